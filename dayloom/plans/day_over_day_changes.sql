-- Apps added, removed and changed per day against the previous day that has rows.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        game_title DESC NULLS LAST, developer DESC NULLS LAST, publisher DESC NULLS LAST, owners DESC NULLS LAST, price DESC NULLS LAST, initialprice DESC NULLS LAST, discount DESC NULLS LAST) = 1
),
days AS (SELECT DISTINCT dt FROM apps),
pairs AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM days)
SELECT p.dt, p.prev_dt,
       (SELECT count(*) FROM apps a WHERE a.dt = p.dt) AS apps,
       (SELECT count(*) FROM apps a WHERE a.dt = p.dt
          AND NOT EXISTS (SELECT 1 FROM apps b WHERE b.dt = p.prev_dt AND b.appid = a.appid)) AS added,
       (SELECT count(*) FROM apps b WHERE b.dt = p.prev_dt
          AND NOT EXISTS (SELECT 1 FROM apps a WHERE a.dt = p.dt AND a.appid = b.appid)) AS removed,
       (SELECT count(*) FROM apps a JOIN apps b ON b.dt = p.prev_dt AND b.appid = a.appid
         WHERE a.dt = p.dt
           AND NOT (a.game_title IS NOT DISTINCT FROM b.game_title AND a.developer IS NOT DISTINCT FROM b.developer
                AND a.publisher IS NOT DISTINCT FROM b.publisher AND a.owners IS NOT DISTINCT FROM b.owners
                AND a.price IS NOT DISTINCT FROM b.price AND a.initialprice IS NOT DISTINCT FROM b.initialprice
                AND a.discount IS NOT DISTINCT FROM b.discount)) AS changed
FROM pairs p
WHERE p.prev_dt IS NOT NULL
