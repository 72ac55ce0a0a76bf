-- Root of every run's resume chain and its depth; chains that break or loop give nulls.
WITH RECURSIVE walk(crawl_id, cur, parent, depth, seen) AS (
  SELECT crawl_id, crawl_id, resumed_from, 0, [crawl_id] FROM crawl_runs
  UNION ALL
  SELECT w.crawl_id, r.crawl_id, r.resumed_from, w.depth + 1, list_append(w.seen, r.crawl_id)
  FROM walk w JOIN crawl_runs r ON r.crawl_id = w.parent
  WHERE NOT list_contains(w.seen, r.crawl_id)
), roots AS (
  SELECT crawl_id, cur AS root_crawl_id, depth FROM walk WHERE parent IS NULL
)
SELECT c.crawl_id, r.root_crawl_id, CAST(r.depth AS INTEGER) AS depth
FROM crawl_runs c LEFT JOIN roots r ON c.crawl_id = r.crawl_id
