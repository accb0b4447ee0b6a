-- Versioned history per app: a version opens at the first day and whenever the tracked values change.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        game_title DESC NULLS LAST, developer DESC NULLS LAST, publisher DESC NULLS LAST, owners DESC NULLS LAST, price DESC NULLS LAST, initialprice DESC NULLS LAST, discount DESC NULLS LAST) = 1
),
flagged AS (
    SELECT appid, dt, game_title, developer, publisher, owners, price, initialprice, discount,
           CASE WHEN lag(dt) OVER w IS NULL THEN 1
                WHEN game_title IS NOT DISTINCT FROM lag(game_title) OVER w
                 AND developer IS NOT DISTINCT FROM lag(developer) OVER w
                 AND publisher IS NOT DISTINCT FROM lag(publisher) OVER w
                 AND owners IS NOT DISTINCT FROM lag(owners) OVER w
                 AND price IS NOT DISTINCT FROM lag(price) OVER w
                 AND initialprice IS NOT DISTINCT FROM lag(initialprice) OVER w
                 AND discount IS NOT DISTINCT FROM lag(discount) OVER w THEN 0
                ELSE 1 END AS opens
    FROM apps
    WINDOW w AS (PARTITION BY appid ORDER BY dt)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY appid ORDER BY dt ROWS UNBOUNDED PRECEDING) AS version FROM flagged
),
versions AS (
    SELECT appid, version, min(dt) AS valid_from, max(dt) AS valid_to,
           arg_min(game_title, dt) AS game_title, arg_min(developer, dt) AS developer,
           arg_min(publisher, dt) AS publisher, arg_min(owners, dt) AS owners, arg_min(price, dt) AS price,
           arg_min(initialprice, dt) AS initialprice, arg_min(discount, dt) AS discount
    FROM numbered GROUP BY appid, version
)
SELECT appid, valid_from, valid_to, version = max(version) OVER (PARTITION BY appid) AS is_current,
       game_title, developer, publisher, owners, price, initialprice, discount
FROM versions
