-- Expected monthly extracts that are missing, shrunk or grown by more than a factor of 2.
WITH span AS (
  SELECT min(strptime(ref_month, '%Y%m')) AS lo, max(strptime(ref_month, '%Y%m')) AS hi FROM beneficiaries
), expected AS (
  SELECT s.SG_UF AS file_uf, st.TP_SITUACAO, strftime(m.month, '%Y%m') AS ref_month
  FROM (SELECT DISTINCT SG_UF FROM state_regions) s, (VALUES ('ATIVO'), ('INATIVO')) st(TP_SITUACAO),
    (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM span) m
), counted AS (
  SELECT e.*, (SELECT count(DISTINCT (b.source_file, b.line_no)) FROM beneficiaries b
    WHERE b.ref_month = e.ref_month AND b.TP_SITUACAO = e.TP_SITUACAO AND split_part(b.source_file, '_', 3) = e.file_uf) AS lines
  FROM expected e
), compared AS (
  SELECT *, lag(lines) OVER (PARTITION BY file_uf, TP_SITUACAO ORDER BY ref_month) AS previous FROM counted
), judged AS (
  SELECT ref_month, TP_SITUACAO, file_uf,
    CASE WHEN lines = 0 THEN 'missing' WHEN lines * 2 < previous THEN 'shrunk'
         WHEN previous > 0 AND lines > previous * 2 THEN 'grown' END AS problem, lines, previous
  FROM compared
)
SELECT * FROM judged WHERE problem IS NOT NULL
