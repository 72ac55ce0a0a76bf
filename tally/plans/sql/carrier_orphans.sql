-- Carrier codes used by rows but absent from the register.
SELECT b.CD_OPERADORA, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT b.source_file) AS BIGINT) AS files,
  min(b.ref_month) AS first_month, max(b.ref_month) AS last_month
FROM beneficiaries b
WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.CD_OPERADORA = b.CD_OPERADORA)
GROUP BY b.CD_OPERADORA
