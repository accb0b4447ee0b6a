-- Days on which an app's parsed price or discount differs from its previous observed day.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        price DESC NULLS LAST, discount DESC NULLS LAST) = 1
),
typed AS (
    SELECT dt, appid,
           CASE WHEN regexp_full_match(price, '-?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS price_value,
           CASE WHEN regexp_full_match(discount, '-?[0-9]+') THEN TRY_CAST(discount AS INTEGER) END AS discount_value
    FROM apps
),
steps AS (
    SELECT dt, appid, lag(dt) OVER w AS prev_dt,
           lag(price_value) OVER w AS old_price, price_value AS new_price,
           lag(discount_value) OVER w AS old_discount, discount_value AS new_discount
    FROM typed WINDOW w AS (PARTITION BY appid ORDER BY dt)
)
SELECT * FROM steps
WHERE prev_dt IS NOT NULL
  AND (old_price IS DISTINCT FROM new_price OR old_discount IS DISTINCT FROM new_discount)
