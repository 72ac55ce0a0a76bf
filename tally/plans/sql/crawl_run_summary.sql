-- One line per logical run: runs, stops, time span, pages and requests.
WITH RECURSIVE walk(crawl_id, cur, parent, depth, seen) AS (
  SELECT crawl_id, crawl_id, resumed_from, 0, [crawl_id] FROM crawl_runs
  UNION ALL
  SELECT w.crawl_id, r.crawl_id, r.resumed_from, w.depth + 1, list_append(w.seen, r.crawl_id)
  FROM walk w JOIN crawl_runs r ON r.crawl_id = w.parent
  WHERE NOT list_contains(w.seen, r.crawl_id)
), roots AS (
  SELECT crawl_id, cur AS root_crawl_id, depth FROM walk WHERE parent IS NULL
), runs AS (
  SELECT c.*, r.root_crawl_id FROM crawl_runs c JOIN roots r ON c.crawl_id = r.crawl_id
), per_root AS (
  SELECT root_crawl_id, count(*) AS runs, count_if(finished_at IS NULL) AS stopped,
    max(CASE WHEN crawl_id = root_crawl_id THEN started_at END) AS started_at,
    max(finished_at) AS max_finished,
    arg_max(finished_at, (started_at, crawl_id)) AS last_finished,
    max(CASE WHEN crawl_id = root_crawl_id THEN 1 END) AS has_root
  FROM runs GROUP BY 1
), pages AS (
  SELECT r.root_crawl_id, count(DISTINCT p.page_id) AS pages, count(DISTINCT p.form_body) AS requests
  FROM station_pages p JOIN roots r ON p.crawl_id = r.crawl_id GROUP BY 1
)
SELECT p.root_crawl_id, CAST(p.runs AS BIGINT) AS runs, CAST(p.stopped AS BIGINT) AS stopped, p.started_at,
  CASE WHEN p.last_finished IS NOT NULL THEN p.max_finished END AS finished_at,
  CAST(coalesce(g.pages, 0) AS BIGINT) AS pages, CAST(coalesce(g.requests, 0) AS BIGINT) AS requests
FROM per_root p LEFT JOIN pages g ON p.root_crawl_id = g.root_crawl_id
