-- Rows the serving table holds more than once.
SELECT dt, appid, run_id, count(*) AS copies
FROM serving_games
GROUP BY appid, game_title, developer, publisher, score_rank, positive, negative, userscore, owners, average_forever, average_2weeks, median_forever, median_2weeks, ccu, price, initialprice, discount, run_id, ingestion_timestamp, dt
HAVING count(*) > 1
