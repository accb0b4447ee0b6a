-- Days on which an app's parsed owner lower bound differs from its previous observed one.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        owners DESC NULLS LAST) = 1
),
banded AS (
    SELECT dt, appid, owners, TRY_CAST(replace(trim(split_part(owners, '..', 1)), ',', '') AS BIGINT) AS low
    FROM apps
    WHERE regexp_full_match(owners, '\s*([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\s*\.\.\s*([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\s*')
),
steps AS (
    SELECT dt, appid, lag(dt) OVER w AS prev_dt, lag(owners) OVER w AS old_owners, owners AS new_owners,
           lag(low) OVER w AS old_low, low AS new_low
    FROM banded WINDOW w AS (PARTITION BY appid ORDER BY dt)
)
SELECT dt, appid, prev_dt, old_owners, new_owners, CASE WHEN new_low > old_low THEN 'up' ELSE 'down' END AS direction
FROM steps
WHERE prev_dt IS NOT NULL AND old_low <> new_low
