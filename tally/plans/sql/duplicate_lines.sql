-- Lines present in more than one row; same_values when all copies agree outside loaded_at.
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
  (count(DISTINCT ref_month) <= 1 AND count(ref_month) IN (0, count(*))
   AND count(DISTINCT ID_BENEFICIARIO) <= 1 AND count(ID_BENEFICIARIO) IN (0, count(*))
   AND count(DISTINCT CD_OPERADORA) <= 1 AND count(CD_OPERADORA) IN (0, count(*))
   AND count(DISTINCT TP_SITUACAO) <= 1 AND count(TP_SITUACAO) IN (0, count(*))
   AND count(DISTINCT TP_SEXO) <= 1 AND count(TP_SEXO) IN (0, count(*))
   AND count(DISTINCT DT_NASCIMENTO) <= 1 AND count(DT_NASCIMENTO) IN (0, count(*))
   AND count(DISTINCT SG_UF) <= 1 AND count(SG_UF) IN (0, count(*))
   AND count(DISTINCT CD_MUNICIPIO) <= 1 AND count(CD_MUNICIPIO) IN (0, count(*))
   AND count(DISTINCT NM_PLANO) <= 1 AND count(NM_PLANO) IN (0, count(*))) AS same_values
FROM beneficiaries GROUP BY source_file, line_no HAVING count(*) > 1
