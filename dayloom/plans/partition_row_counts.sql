-- Rows per day of the silver table, duplicates included.
SELECT dt, count(*) AS row_count FROM game_snapshots GROUP BY dt
