-- State codes that are not exactly a known code, per value and file state.
SELECT b.SG_UF, split_part(b.source_file, '_', 3) AS file_uf, CAST(count(*) AS BIGINT) AS rows,
  max(f.SG_UF) IS NOT NULL AS fixable
FROM beneficiaries b
LEFT JOIN state_regions e ON b.SG_UF = e.SG_UF
LEFT JOIN state_regions f ON upper(trim(b.SG_UF)) = f.SG_UF
WHERE e.SG_UF IS NULL
GROUP BY b.SG_UF, split_part(b.source_file, '_', 3)
