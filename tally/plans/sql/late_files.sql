-- Files first loaded more than 30 days after the end of their reference month.
WITH f AS (
  SELECT source_file, max(ref_month) AS ref_month, min(loaded_at) AS first_loaded_at,
    CAST(count(DISTINCT line_no) AS BIGINT) AS lines
  FROM beneficiaries GROUP BY source_file
), e AS (
  SELECT *, epoch_us(first_loaded_at)
      - epoch_us(timezone('UTC', (strptime(ref_month, '%Y%m') + INTERVAL 1 MONTH)::TIMESTAMP)) AS delay_us
  FROM f
)
SELECT source_file, ref_month, first_loaded_at,
  CAST(floor(delay_us / 86400000000) AS BIGINT) AS delay_days, lines
FROM e WHERE delay_us > 30 * 86400000000
