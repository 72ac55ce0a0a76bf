-- Median and 90th-percentile calendar age (smallest age reaching the fraction) per region and sex.
WITH d AS (
  SELECT r.REGIAO, CASE WHEN upper(trim(b.TP_SEXO)) IN ('F', 'M') THEN upper(trim(b.TP_SEXO)) END AS sex,
    try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE AS birth
  FROM beneficiaries b LEFT JOIN state_regions r ON b.SG_UF = r.SG_UF
  WHERE regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y') IS NOT NULL
), h AS (
  SELECT REGIAO, sex, 2021 - year(birth) - CASE WHEN 315 < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS age,
    count(*) AS n
  FROM d GROUP BY 1, 2, 3
), c AS (
  SELECT REGIAO, sex, age, sum(n) OVER (PARTITION BY REGIAO, sex) AS total,
    sum(n) OVER (PARTITION BY REGIAO, sex ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM h
)
SELECT REGIAO, sex, CAST(max(total) AS BIGINT) AS rows,
  CAST(min(CASE WHEN cum >= total * 0.5 THEN age END) AS DOUBLE) AS p50,
  CAST(min(CASE WHEN cum >= total * 0.9 THEN age END) AS DOUBLE) AS p90
FROM c GROUP BY 1, 2
