-- Band-variant cumulative report leaving out rows with an unreadable birth date.
WITH long AS (
WITH kept AS (
  SELECT * FROM beneficiaries
  WHERE TP_SEXO IS NOT NULL AND TP_SEXO <> '' AND TP_SEXO NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    AND DT_NASCIMENTO IS NOT NULL AND DT_NASCIMENTO <> ''
    AND DT_NASCIMENTO NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    AND SG_UF IS NOT NULL AND SG_UF <> '' AND SG_UF NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
), dated AS (
  SELECT k.TP_SEXO, k.SG_UF,
    CASE WHEN regexp_full_match(k.DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(k.DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS birth
  FROM kept k
), aged AS (
  SELECT TP_SEXO, SG_UF,
    2021 - year(birth) - CASE WHEN 315 < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS age
  FROM dated WHERE birth IS NOT NULL
)
SELECT a.TP_SEXO,
  CASE WHEN age <= 18 THEN '18-' WHEN age <= 45 THEN '19-45' WHEN age <= 60 THEN '46-60'
       WHEN age <= 80 THEN '61-80' WHEN age > 80 THEN '81+' END AS FAIXA_ETARIA,
  coalesce(r.REGIAO, a.SG_UF) AS REGIAO,
  CAST(count(*) AS BIGINT) AS QTD_PESSOAS
FROM aged a LEFT JOIN state_regions r ON a.SG_UF = r.SG_UF
GROUP BY 1, 2, 3
)
SELECT TP_SEXO, REGIAO,
  CAST(sum(CASE WHEN FAIXA_ETARIA IN ('18-') THEN QTD_PESSOAS END) AS BIGINT) AS QTD_ATE_18,
  CAST(sum(CASE WHEN FAIXA_ETARIA IN ('18-', '19-45') THEN QTD_PESSOAS END) AS BIGINT) AS QTD_ATE_45,
  CAST(sum(CASE WHEN FAIXA_ETARIA IN ('18-', '19-45', '46-60') THEN QTD_PESSOAS END) AS BIGINT) AS QTD_ATE_60,
  CAST(sum(CASE WHEN FAIXA_ETARIA IN ('18-', '19-45', '46-60', '61-80') THEN QTD_PESSOAS END) AS BIGINT) AS QTD_ATE_80,
  CAST(sum(CASE WHEN FAIXA_ETARIA IN ('81+') THEN QTD_PESSOAS END) AS BIGINT) AS QTD_MAIOR_80
FROM long GROUP BY TP_SEXO, REGIAO
