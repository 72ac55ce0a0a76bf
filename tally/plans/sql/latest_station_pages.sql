-- Per logical run and request body: the latest stored page and the number of fetches.
WITH RECURSIVE walk(crawl_id, cur, parent, depth, seen) AS (
  SELECT crawl_id, crawl_id, resumed_from, 0, [crawl_id] FROM crawl_runs
  UNION ALL
  SELECT w.crawl_id, r.crawl_id, r.resumed_from, w.depth + 1, list_append(w.seen, r.crawl_id)
  FROM walk w JOIN crawl_runs r ON r.crawl_id = w.parent
  WHERE NOT list_contains(w.seen, r.crawl_id)
), roots AS (
  SELECT crawl_id, cur AS root_crawl_id, depth FROM walk WHERE parent IS NULL
), pages AS (
  SELECT DISTINCT p.page_id, p.crawl_id, p.fetched_at, p.http_status, p.form_body, r.root_crawl_id
  FROM station_pages p JOIN roots r ON p.crawl_id = r.crawl_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root_crawl_id, form_body ORDER BY fetched_at DESC, page_id DESC) AS n,
    count(*) OVER (PARTITION BY root_crawl_id, form_body) AS fetches
  FROM pages
)
SELECT root_crawl_id, form_body, page_id, fetched_at, http_status, CAST(fetches AS BIGINT) AS fetches
FROM ranked WHERE n = 1
