-- Runs of observed days with a discount per app, with the players during the run and in the week before it.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        ccu DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST) = 1
),
typed AS (
    SELECT dt, appid, ccu,
           CASE WHEN regexp_full_match(price, '-?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS price,
           CASE WHEN regexp_full_match(discount, '-?[0-9]+') THEN TRY_CAST(discount AS INTEGER) END AS discount
    FROM apps
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY dt)
              - row_number() OVER (PARTITION BY appid, coalesce(discount > 0, false) ORDER BY dt) AS run
    FROM typed
),
sales AS (
    SELECT appid, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS days_on_sale, max(discount) AS max_discount,
           min(price) AS lowest_price, avg(ccu) AS ccu_during
    FROM numbered WHERE discount > 0 GROUP BY appid, run
),
compared AS (
    SELECT s.*, (SELECT avg(t.ccu) FROM typed t
                 WHERE t.appid = s.appid AND NOT coalesce(t.discount > 0, false)
                   AND CAST(s.start_dt AS DATE) - CAST(t.dt AS DATE) BETWEEN 1 AND 7) AS ccu_before
    FROM sales s
)
SELECT *, CASE WHEN ccu_before <> 0 THEN ccu_during / ccu_before - 1 END AS uplift FROM compared
