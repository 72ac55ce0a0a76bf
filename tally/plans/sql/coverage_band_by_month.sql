-- Band-variant rows per extract month, sex, band and region; ages in completed years on the
-- month's last day; rows with an unreadable birth date left out.
WITH kept AS (
  SELECT * FROM beneficiaries
  WHERE TP_SEXO IS NOT NULL AND TP_SEXO <> '' AND TP_SEXO NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    AND DT_NASCIMENTO IS NOT NULL AND DT_NASCIMENTO <> ''
    AND DT_NASCIMENTO NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
    AND SG_UF IS NOT NULL AND SG_UF <> '' AND SG_UF NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
), dated AS (
  SELECT k.ref_month, k.TP_SEXO, k.SG_UF,
    last_day(strptime(k.ref_month, '%Y%m')::DATE) AS month_end,
    CASE WHEN regexp_full_match(k.DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(k.DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS birth
  FROM kept k
), aged AS (
  SELECT ref_month, TP_SEXO, SG_UF,
    year(month_end) - year(birth)
      - CASE WHEN month(month_end) * 100 + day(month_end) < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS age
  FROM dated WHERE birth IS NOT NULL
)
SELECT a.ref_month, a.TP_SEXO,
  CASE WHEN age <= 18 THEN '18-' WHEN age <= 45 THEN '19-45' WHEN age <= 60 THEN '46-60'
       WHEN age <= 80 THEN '61-80' WHEN age > 80 THEN '81+' END AS FAIXA_ETARIA,
  coalesce(r.REGIAO, a.SG_UF) AS REGIAO,
  CAST(count(*) AS BIGINT) AS QTD_PESSOAS
FROM aged a LEFT JOIN state_regions r ON a.SG_UF = r.SG_UF
GROUP BY 1, 2, 3, 4
