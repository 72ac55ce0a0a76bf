-- Rows per birth-date class and whether the date lies after the extract month.
WITH c AS (
  SELECT DT_NASCIMENTO AS t,
    CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS strict,
    CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS lenient,
    last_day(strptime(ref_month, '%Y%m')::DATE) AS month_end
  FROM beneficiaries
)
SELECT
  CASE WHEN t IS NULL OR t = '' OR trim(t) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN 'missing'
       WHEN strict IS NOT NULL THEN 'strict'
       WHEN lenient IS NOT NULL THEN 'unpadded'
       WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'impossible'
       ELSE 'other' END AS date_class,
  coalesce(lenient > month_end, false) AS future,
  CAST(count(*) AS BIGINT) AS rows
FROM c GROUP BY 1, 2
