-- Each day of the silver table compared with its serving copy.
WITH s AS (SELECT appid, game_title, developer, publisher, score_rank, positive, negative, userscore, owners, average_forever, average_2weeks, median_forever, median_2weeks, ccu, price, initialprice, discount, run_id, ingestion_timestamp, dt, count(*) AS n FROM game_snapshots GROUP BY ALL),
t AS (SELECT appid, game_title, developer, publisher, score_rank, positive, negative, userscore, owners, average_forever, average_2weeks, median_forever, median_2weeks, ccu, price, initialprice, discount, run_id, ingestion_timestamp, dt, count(*) AS n FROM serving_games GROUP BY ALL),
j AS (
    SELECT coalesce(s.dt, t.dt) AS dt, coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn
    FROM s FULL OUTER JOIN t ON s.appid IS NOT DISTINCT FROM t.appid AND s.game_title IS NOT DISTINCT FROM t.game_title AND s.developer IS NOT DISTINCT FROM t.developer AND s.publisher IS NOT DISTINCT FROM t.publisher AND s.score_rank IS NOT DISTINCT FROM t.score_rank AND s.positive IS NOT DISTINCT FROM t.positive AND s.negative IS NOT DISTINCT FROM t.negative AND s.userscore IS NOT DISTINCT FROM t.userscore AND s.owners IS NOT DISTINCT FROM t.owners AND s.average_forever IS NOT DISTINCT FROM t.average_forever AND s.average_2weeks IS NOT DISTINCT FROM t.average_2weeks AND s.median_forever IS NOT DISTINCT FROM t.median_forever AND s.median_2weeks IS NOT DISTINCT FROM t.median_2weeks AND s.ccu IS NOT DISTINCT FROM t.ccu AND s.price IS NOT DISTINCT FROM t.price AND s.initialprice IS NOT DISTINCT FROM t.initialprice AND s.discount IS NOT DISTINCT FROM t.discount AND s.run_id IS NOT DISTINCT FROM t.run_id AND s.ingestion_timestamp IS NOT DISTINCT FROM t.ingestion_timestamp AND s.dt IS NOT DISTINCT FROM t.dt
),
per_day AS (
    SELECT dt, sum(sn) AS source_rows, sum(tn) AS target_rows,
           count(*) FILTER (WHERE tn = 0) AS rows_only_in_source,
           count(*) FILTER (WHERE sn = 0) AS rows_only_in_target,
           count(*) FILTER (WHERE sn > 0 AND tn > 0 AND sn <> tn) AS uneven
    FROM j GROUP BY dt
)
SELECT dt, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CASE WHEN target_rows = 0 THEN 'missing_in_target'
            WHEN source_rows = 0 THEN 'missing_in_source'
            WHEN rows_only_in_source = 0 AND rows_only_in_target = 0 AND uneven = 0 THEN 'match'
            WHEN rows_only_in_source = 0 AND rows_only_in_target = 0 THEN 'count_mismatch'
            ELSE 'value_mismatch' END AS status,
       rows_only_in_source, rows_only_in_target
FROM per_day
