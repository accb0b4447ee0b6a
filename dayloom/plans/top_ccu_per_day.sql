-- Ten apps with most concurrent users per day.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        game_title DESC NULLS LAST, ccu DESC NULLS LAST) = 1
)
SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY ccu DESC, appid) AS INTEGER) AS ccu_rank, appid, game_title, ccu
FROM apps
WHERE ccu IS NOT NULL
QUALIFY ccu_rank <= 10
