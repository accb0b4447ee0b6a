-- Distinct non-null days of the silver table.
SELECT DISTINCT dt FROM game_snapshots WHERE dt IS NOT NULL
