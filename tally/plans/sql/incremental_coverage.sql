-- Flag-variant coverage per extract month from the latest delivery of every file alone.
WITH lines AS (
  SELECT * FROM beneficiaries
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
    AND row_number() OVER (PARTITION BY source_file, loaded_at, line_no) = 1
), rows AS (
  SELECT b.ref_month, b.TP_SEXO, r.REGIAO,
         floor(datediff('day',
           CASE WHEN regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE END,
           last_day(strptime(b.ref_month, '%Y%m')::DATE)) / 365.25) AS age
  FROM lines b LEFT JOIN state_regions r ON b.SG_UF = r.SG_UF
)
SELECT ref_month, TP_SEXO, REGIAO,
  CAST(sum(CASE WHEN age <= 18 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_18,
  CAST(sum(CASE WHEN age <= 45 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_45,
  CAST(sum(CASE WHEN age <= 60 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_60,
  CAST(sum(CASE WHEN age <= 80 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_80,
  CAST(sum(CASE WHEN age > 80 THEN 1 ELSE 0 END) AS BIGINT) AS MAIOR_80,
  CAST(count(*) AS BIGINT) AS TOTAL
FROM rows GROUP BY ref_month, TP_SEXO, REGIAO
