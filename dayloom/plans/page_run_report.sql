-- Fetch runs per day, and the run whose pages land.
WITH unique_rows AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches),
responses AS (
    SELECT * FROM unique_rows
    QUALIFY row_number() OVER (PARTITION BY dt, run_id, page ORDER BY attempt DESC, fetch_id DESC) = 1
),
statuses AS (
    SELECT dt, run_id, page,
           CASE WHEN body IS NULL THEN 'failed'
                WHEN body = '' OR regexp_full_match(body, '[ \t\n\r]*(\{[ \t\n\r]*\}|\[[ \t\n\r]*\]|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*') THEN 'end'
                WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END THEN 'ok'
                ELSE 'broken' END AS status
    FROM responses
),
runs AS (SELECT dt, run_id, min(requested_at) AS started_at FROM page_fetches GROUP BY dt, run_id),
stops AS (
    SELECT r.dt, r.run_id, r.started_at,
           (SELECT min(g.p) FROM (SELECT unnest(range(0, (SELECT count(*) FROM statuses s WHERE s.dt = r.dt AND s.run_id = r.run_id) + 1)) AS p) g
             WHERE NOT EXISTS (SELECT 1 FROM statuses s WHERE s.dt = r.dt AND s.run_id = r.run_id AND s.page = g.p AND s.status = 'ok')) AS stop_page
    FROM runs r
),
trimmed AS (
    SELECT st.dt, st.run_id, st.started_at, CAST(st.stop_page AS INTEGER) AS pages_landed, CAST(st.stop_page AS INTEGER) AS stop_page,
           coalesce((SELECT s.status FROM statuses s WHERE s.dt = st.dt AND s.run_id = st.run_id AND s.page = st.stop_page), 'missing') AS stop_reason
    FROM stops st
),
last_run AS (
    SELECT * FROM trimmed QUALIFY row_number() OVER (PARTITION BY dt ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT t.dt, count(*) AS runs, count(*) FILTER (WHERE t.stop_reason = 'end') AS complete_runs,
       (SELECT count(DISTINCT fetch_id) FROM page_fetches f WHERE f.dt = t.dt) AS attempts,
       (SELECT count(DISTINCT fetch_id) FROM page_fetches f WHERE f.dt = t.dt AND f.body IS NULL) AS failed_attempts,
       any_value(l.run_id) AS landed_run, any_value(l.pages_landed) AS landed_pages,
       any_value(l.stop_reason = 'end') AS landed_complete
FROM trimmed t JOIN last_run l ON l.dt = t.dt
GROUP BY t.dt
