-- Owner range text parsed into numeric bounds.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        owners DESC NULLS LAST) = 1
),
parsed AS (
    SELECT dt, appid, owners,
           regexp_full_match(owners, '\s*([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\s*\.\.\s*([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\s*') AS ok
    FROM apps
)
SELECT dt, appid, owners,
       CASE WHEN ok THEN TRY_CAST(replace(trim(split_part(owners, '..', 1)), ',', '') AS BIGINT) END AS owners_low,
       CASE WHEN ok THEN TRY_CAST(replace(trim(split_part(owners, '..', 2)), ',', '') AS BIGINT) END AS owners_high
FROM parsed
