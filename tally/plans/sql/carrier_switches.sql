-- People who left one carrier and joined another within three months, from the months of membership alone.
WITH lines AS (
  SELECT * FROM beneficiaries
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) = 1
), held AS (
  SELECT DISTINCT ID_BENEFICIARIO AS id, CD_OPERADORA AS c, ref_month[:4]::INT * 12 + ref_month[5:]::INT - 1 AS m
  FROM lines WHERE TP_SITUACAO = 'ATIVO'
), span AS (
  SELECT min(ref_month[:4]::INT * 12 + ref_month[5:]::INT - 1) AS a, max(ref_month[:4]::INT * 12 + ref_month[5:]::INT - 1) AS z
  FROM beneficiaries
), leaving AS (
  SELECT * FROM held h, span WHERE m < z
    AND NOT EXISTS (SELECT 1 FROM held o WHERE o.id = h.id AND o.c = h.c AND o.m BETWEEN h.m + 1 AND h.m + 3)
), joining AS (
  SELECT *, (SELECT min(o.m) FROM held o WHERE o.id = h.id AND o.c = h.c AND o.m >= h.m
             AND NOT EXISTS (SELECT 1 FROM held x WHERE x.id = h.id AND x.c = h.c AND x.m = o.m + 1)) AS ends
  FROM held h, span WHERE m > a
    AND NOT EXISTS (SELECT 1 FROM held o WHERE o.id = h.id AND o.c = h.c AND o.m BETWEEN h.m - 3 AND h.m - 1)
)
SELECT l.id AS ID_BENEFICIARIO, l.c AS from_carrier, j.c AS to_carrier,
  printf('%04d%02d', l.m // 12, l.m % 12 + 1) AS left_month, printf('%04d%02d', j.m // 12, j.m % 12 + 1) AS joined_month,
  j.m - l.m AS gap
FROM leaving l JOIN joining j ON l.id = j.id AND l.c <> j.c AND abs(j.m - l.m) <= 3 AND j.ends > l.m
