-- Rows and distinct files per UTC load day and reference month.
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, ref_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM beneficiaries GROUP BY 1, 2
