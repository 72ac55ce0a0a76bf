-- Rows per macro-region, sex and five-year age group.
WITH d AS (
  SELECT r.REGIAO, b.TP_SEXO, try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE AS birth
  FROM beneficiaries b LEFT JOIN state_regions r ON b.SG_UF = r.SG_UF
  WHERE regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y') IS NOT NULL AND b.TP_SEXO IN ('F', 'M')
), a AS (
  SELECT REGIAO, TP_SEXO, 2021 - year(birth) - CASE WHEN 315 < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS age
  FROM d
)
SELECT REGIAO, TP_SEXO,
  CAST(CASE WHEN age < 0 THEN -5 WHEN age >= 100 THEN 100 ELSE floor(age / 5) * 5 END AS INTEGER) AS age_group,
  CAST(count(*) AS BIGINT) AS rows
FROM a GROUP BY 1, 2, 3
