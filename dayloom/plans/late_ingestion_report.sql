-- Days between a row's day and the UTC date of its ingestion, per layer and day.
WITH lagged AS (
    SELECT 'bronze' AS layer, dt,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_timestamp) / 86400000000) AS INTEGER) - CAST(dt AS DATE) AS INTEGER) AS lag_days
    FROM bronze_pages
    UNION ALL
    SELECT 'silver', dt,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ingestion_timestamp) / 86400000000) AS INTEGER) - CAST(dt AS DATE) AS INTEGER)
    FROM game_snapshots
)
SELECT layer, dt, count(*) AS rows_seen, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 1) AS late_rows
FROM lagged GROUP BY layer, dt
