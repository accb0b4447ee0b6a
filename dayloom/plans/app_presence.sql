-- First and last day per app, days present, table days missed in between, and whether it left.
WITH app_days AS (SELECT DISTINCT appid, dt FROM game_snapshots WHERE appid IS NOT NULL),
days AS (SELECT DISTINCT dt FROM game_snapshots WHERE dt IS NOT NULL),
per_app AS (SELECT appid, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days_present FROM app_days GROUP BY appid)
SELECT appid, first_dt, last_dt, days_present,
       (SELECT count(*) FROM days d
         WHERE d.dt > per_app.first_dt AND d.dt < per_app.last_dt
           AND NOT EXISTS (SELECT 1 FROM app_days r WHERE r.appid = per_app.appid AND r.dt = d.dt)) AS missing_days,
       last_dt < (SELECT max(dt) FROM days) AS delisted
FROM per_app
