-- Flag-variant counts of distinct active people in the latest month, per cleaned state.
WITH latest AS (SELECT max(ref_month) AS m FROM beneficiaries),
rows AS (
  SELECT b.ID_BENEFICIARIO, r.SG_UF AS SG_UF_CLEAN, b.ref_month,
         CASE WHEN regexp_full_match(b.DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_strptime(b.DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS birth
  FROM beneficiaries b
  JOIN latest ON b.ref_month = latest.m
  LEFT JOIN state_regions r ON upper(trim(b.SG_UF)) = r.SG_UF
  WHERE b.TP_SITUACAO = 'ATIVO'
), people AS (
  SELECT ID_BENEFICIARIO, SG_UF_CLEAN,
         floor(datediff('day', min(birth), last_day(strptime(min(ref_month), '%Y%m')::DATE)) / 365.25) AS age
  FROM rows GROUP BY ID_BENEFICIARIO, SG_UF_CLEAN
)
SELECT SG_UF_CLEAN,
  CAST(sum(CASE WHEN age <= 18 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_18,
  CAST(sum(CASE WHEN age <= 45 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_45,
  CAST(sum(CASE WHEN age <= 60 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_60,
  CAST(sum(CASE WHEN age <= 80 THEN 1 ELSE 0 END) AS BIGINT) AS ATE_80,
  CAST(sum(CASE WHEN age > 80 THEN 1 ELSE 0 END) AS BIGINT) AS MAIOR_80,
  CAST(count(*) AS BIGINT) AS persons
FROM people GROUP BY SG_UF_CLEAN
