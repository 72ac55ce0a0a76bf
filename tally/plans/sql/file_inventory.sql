-- One row per extract file as loaded.
SELECT source_file, max(ref_month) AS ref_month, max(TP_SITUACAO) AS TP_SITUACAO,
  split_part(source_file, '_', 3) AS file_uf,
  CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
  CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
  CAST(count(*) AS BIGINT) AS rows,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM beneficiaries GROUP BY source_file
