-- Latest row per (dt, appid) of the silver table; null appids of a day form one group.
SELECT appid, game_title, developer, publisher, score_rank, positive, negative, userscore, owners, average_forever, average_2weeks, median_forever, median_2weeks, ccu, price, initialprice, discount, run_id, ingestion_timestamp, dt
FROM game_snapshots
QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        game_title DESC NULLS LAST, developer DESC NULLS LAST, publisher DESC NULLS LAST, score_rank DESC NULLS LAST, positive DESC NULLS LAST, negative DESC NULLS LAST, userscore DESC NULLS LAST, owners DESC NULLS LAST, average_forever DESC NULLS LAST, average_2weeks DESC NULLS LAST, median_forever DESC NULLS LAST, median_2weeks DESC NULLS LAST, ccu DESC NULLS LAST, price DESC NULLS LAST, initialprice DESC NULLS LAST, discount DESC NULLS LAST) = 1
