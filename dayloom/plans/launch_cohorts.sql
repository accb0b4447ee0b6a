-- Apps launched after the table's first day, by launch week and full week of life: how many, still listed, players kept.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        game_title DESC NULLS LAST, developer DESC NULLS LAST, publisher DESC NULLS LAST, score_rank DESC NULLS LAST, positive DESC NULLS LAST, negative DESC NULLS LAST, userscore DESC NULLS LAST, owners DESC NULLS LAST, average_forever DESC NULLS LAST, average_2weeks DESC NULLS LAST, median_forever DESC NULLS LAST, median_2weeks DESC NULLS LAST, ccu DESC NULLS LAST, price DESC NULLS LAST, initialprice DESC NULLS LAST, discount DESC NULLS LAST) = 1
),
launches AS (
    SELECT appid, CAST(min(dt) AS DATE) AS launch FROM apps
    GROUP BY appid HAVING min(dt) > (SELECT min(dt) FROM game_snapshots)
),
lived AS (
    SELECT appid, launch, week
    FROM launches, (SELECT CAST(range AS INTEGER) AS week FROM range(1000))
    WHERE launch + 7 * week + 6 <= (SELECT CAST(max(dt) AS DATE) FROM game_snapshots)
),
weekly AS (
    SELECT l.appid, l.launch, l.week, count(a.appid) AS days, avg(a.ccu) AS ccu
    FROM lived l LEFT JOIN apps a ON a.appid = l.appid
        AND CAST(a.dt AS DATE) BETWEEN l.launch + 7 * l.week AND l.launch + 7 * l.week + 6
    GROUP BY ALL
),
compared AS (
    SELECT n.*, s.ccu AS start_ccu FROM weekly n JOIN weekly s ON s.appid = n.appid AND s.week = 0
)
SELECT strftime(date_trunc('week', launch), '%Y-%m-%d') AS launch_week, week, count(*) AS apps,
       count(*) FILTER (days > 0) AS listed,
       sum(ccu) FILTER (start_ccu IS NOT NULL) / nullif(sum(start_ccu) FILTER (ccu IS NOT NULL), 0) AS ccu_kept
FROM compared GROUP BY ALL
