-- Stretches of more than ten minutes without a sign of life of a run that had not finished.
WITH runs AS (
  SELECT crawl_id, min(started_at) AS started_at, min(finished_at) AS finished_at FROM crawl_runs GROUP BY crawl_id
), signs AS (
  SELECT crawl_id, started_at AS sign_at FROM runs
  UNION
  SELECT crawl_id, fetched_at FROM station_pages WHERE crawl_id IN (SELECT crawl_id FROM runs)
), silences AS (
  SELECT crawl_id, sign_at, sign_at + INTERVAL 10 MINUTE AS stalled_at,
    lead(sign_at) OVER (PARTITION BY crawl_id ORDER BY sign_at) AS next_at
  FROM signs
)
SELECT s.crawl_id, s.sign_at AS last_sign_at, s.stalled_at,
  (SELECT count(DISTINCT p.page_id) FROM station_pages p WHERE p.crawl_id = s.crawl_id AND p.fetched_at <= s.sign_at) AS pages
FROM silences s JOIN runs r USING (crawl_id)
WHERE (s.next_at IS NULL OR s.next_at > s.stalled_at)
  AND (r.finished_at IS NULL OR r.finished_at > s.stalled_at)
  AND s.stalled_at <= (SELECT max(fetched_at) FROM station_pages)
