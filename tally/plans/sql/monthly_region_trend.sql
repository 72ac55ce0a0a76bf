-- Active rows per month and region with the change from the previous calendar month.
WITH a AS (
  SELECT b.ref_month, r.REGIAO, count(*) AS rows
  FROM beneficiaries b LEFT JOIN state_regions r ON b.SG_UF = r.SG_UF
  WHERE b.TP_SITUACAO = 'ATIVO' GROUP BY 1, 2
), f AS (SELECT min(ref_month) AS first FROM beneficiaries)
SELECT a.ref_month, a.REGIAO, CAST(a.rows AS BIGINT) AS rows,
  CAST(CASE WHEN a.ref_month = f.first THEN NULL ELSE coalesce(p.rows, 0) END AS BIGINT) AS prev_rows,
  CAST(a.rows - CASE WHEN a.ref_month = f.first THEN NULL ELSE coalesce(p.rows, 0) END AS BIGINT) AS change
FROM a CROSS JOIN f
LEFT JOIN a p ON p.REGIAO IS NOT DISTINCT FROM a.REGIAO
  AND p.ref_month = strftime(strptime(a.ref_month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
