-- Per fetch run: time span, attempts, retried pages and failed attempts (repeated log rows once).
WITH unique_rows AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches),
per_page AS (SELECT dt, run_id, page, count(*) AS tries FROM unique_rows GROUP BY ALL)
SELECT r.dt, r.run_id, min(r.requested_at) AS first_request, max(r.requested_at) AS last_request,
       (epoch_us(max(r.requested_at)) - epoch_us(min(r.requested_at))) / 1000000.0 AS duration_seconds,
       count(*) AS attempts,
       (SELECT count(*) FROM per_page p WHERE p.dt = r.dt AND p.run_id = r.run_id AND p.tries > 1) AS retried_pages,
       count(*) FILTER (WHERE r.body IS NULL) AS failed_attempts
FROM unique_rows r
GROUP BY r.dt, r.run_id
