-- Per logical run: error pages, requests fetched again successfully, requests still failing.
WITH RECURSIVE walk(crawl_id, cur, parent, depth, seen) AS (
  SELECT crawl_id, crawl_id, resumed_from, 0, [crawl_id] FROM crawl_runs
  UNION ALL
  SELECT w.crawl_id, r.crawl_id, r.resumed_from, w.depth + 1, list_append(w.seen, r.crawl_id)
  FROM walk w JOIN crawl_runs r ON r.crawl_id = w.parent
  WHERE NOT list_contains(w.seen, r.crawl_id)
), roots AS (
  SELECT crawl_id, cur AS root_crawl_id, depth FROM walk WHERE parent IS NULL
), pages AS (
  SELECT DISTINCT p.page_id, p.fetched_at, p.http_status, p.form_body, r.root_crawl_id
  FROM station_pages p JOIN roots r ON p.crawl_id = r.crawl_id
), req AS (
  SELECT root_crawl_id, form_body,
    count(DISTINCT CASE WHEN http_status <> 200 THEN page_id END) AS errors,
    min(CASE WHEN http_status <> 200 THEN fetched_at END) AS first_error,
    max(CASE WHEN http_status = 200 THEN fetched_at END) AS last_ok,
    arg_max(http_status, (fetched_at, page_id)) AS stored_status
  FROM pages GROUP BY 1, 2
)
SELECT root_crawl_id, CAST(sum(errors) AS BIGINT) AS error_pages,
  CAST(count_if(first_error IS NOT NULL AND last_ok > first_error) AS BIGINT) AS refetched,
  CAST(count_if(stored_status <> 200) AS BIGINT) AS still_failed
FROM req GROUP BY 1
