-- Mean ccu of each app over the trailing seven calendar days.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        ccu DESC NULLS LAST) = 1
)
SELECT dt, appid, ccu, avg(ccu) OVER w AS ccu_avg_7d, CAST(count(ccu) OVER w AS INTEGER) AS days_in_window
FROM apps
WINDOW w AS (PARTITION BY appid ORDER BY CAST(dt AS DATE) RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
