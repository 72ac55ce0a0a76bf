-- Table after merging the late batch: equal to the deduplicated table over all rows.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS n
  FROM beneficiaries
)
SELECT source_file, line_no, loaded_at, ID_BENEFICIARIO, TP_SEXO, DT_NASCIMENTO, SG_UF,
  CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS BIRTH_DATE
FROM ranked WHERE n = 1
