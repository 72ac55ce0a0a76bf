-- Distinct people and rows per cleaned state and extract status.
SELECT r.SG_UF AS SG_UF_CLEAN, b.TP_SITUACAO,
  CAST(count(DISTINCT b.ID_BENEFICIARIO) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS rows
FROM beneficiaries b LEFT JOIN state_regions r ON upper(trim(b.SG_UF)) = r.SG_UF
GROUP BY 1, 2
