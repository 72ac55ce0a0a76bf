-- Flag-variant coverage: cumulative age counts per sex and macro-region.
WITH rows AS (
  SELECT b.TP_SEXO, r.REGIAO,
         floor(datediff('day',
           CASE WHEN regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE END,
           DATE '2021-03-15') / 365.25) AS age
  FROM beneficiaries b LEFT JOIN state_regions r ON b.SG_UF = r.SG_UF
)
SELECT TP_SEXO, REGIAO,
  CAST(sum(CASE WHEN age <= 18 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_18,
  CAST(sum(CASE WHEN age <= 45 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_45,
  CAST(sum(CASE WHEN age <= 60 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_60,
  CAST(sum(CASE WHEN age <= 80 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_80,
  CAST(sum(CASE WHEN age > 80 THEN 1 ELSE 0 END) AS BIGINT) AS MAIOR_80
FROM rows GROUP BY TP_SEXO, REGIAO
