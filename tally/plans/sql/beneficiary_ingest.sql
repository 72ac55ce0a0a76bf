-- Deduplicated extract lines: per (file, line) the copy with the latest loaded_at, plus the strict birth date.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS n
  FROM beneficiaries
)
SELECT source_file, line_no, loaded_at, ref_month, ID_BENEFICIARIO, CD_OPERADORA, TP_SITUACAO, TP_SEXO,
  DT_NASCIMENTO, SG_UF, CD_MUNICIPIO, NM_PLANO,
  CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS BIRTH_DATE
FROM ranked WHERE n = 1
