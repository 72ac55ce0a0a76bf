-- One row of load-quality figures.
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  CAST(count(DISTINCT (source_file, loaded_at)) AS BIGINT) AS loads,
  CAST(count(DISTINCT (source_file, line_no)) AS BIGINT) AS lines,
  CAST(count(DISTINCT ID_BENEFICIARIO) AS BIGINT) AS persons,
  CAST(count_if(NOT coalesce(regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    AND try_strptime(DT_NASCIMENTO, '%d/%m/%Y') IS NOT NULL, false)) AS BIGINT) AS no_date,
  CAST(count_if(NOT coalesce(TP_SEXO IN ('F', 'M'), false)) AS BIGINT) AS bad_sex,
  CAST(count_if(NOT EXISTS (SELECT 1 FROM state_regions r WHERE r.SG_UF = b.SG_UF)) AS BIGINT) AS unknown_state
FROM beneficiaries b
