-- Flag-variant coverage per carrier code with the registered name.
WITH rows AS (
  SELECT b.CD_OPERADORA,
         floor(datediff('day',
           CASE WHEN regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE END,
           DATE '2021-03-15') / 365.25) AS age
  FROM beneficiaries b
), agg AS (
  SELECT CD_OPERADORA,
    CAST(sum(CASE WHEN age <= 18 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_18,
    CAST(sum(CASE WHEN age <= 45 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_45,
    CAST(sum(CASE WHEN age <= 60 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_60,
    CAST(sum(CASE WHEN age <= 80 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_80,
    CAST(sum(CASE WHEN age > 80 THEN 1 ELSE 0 END) AS BIGINT) AS MAIOR_80,
    CAST(count(*) AS BIGINT) AS TOTAL
  FROM rows GROUP BY CD_OPERADORA
)
SELECT a.CD_OPERADORA, c.NM_RAZAO_SOCIAL, a.ATE_18, a.ATE_45, a.ATE_60, a.ATE_80, a.MAIOR_80, a.TOTAL
FROM agg a LEFT JOIN carriers c ON a.CD_OPERADORA = c.CD_OPERADORA
