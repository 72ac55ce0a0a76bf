-- Flag-variant counts per sex and state code as written.
WITH aged AS (
  SELECT TP_SEXO, SG_UF,
    floor(date_diff('day', CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END, DATE '2021-03-15') / 365.25) AS age
  FROM beneficiaries
)
SELECT TP_SEXO, SG_UF,
  count(*) FILTER (age <= 18) AS ATE_18, count(*) FILTER (age <= 45) AS ATE_45, count(*) FILTER (age <= 60) AS ATE_60,
  count(*) FILTER (age <= 80) AS ATE_80, count(*) FILTER (age > 80) AS MAIOR_80
FROM aged GROUP BY ALL
