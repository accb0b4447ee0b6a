-- Company lists split on commas, keeping legal suffixes attached: each comma before
-- a suffix (co., ltd / llc / inc / ltd / l.l.c / co. / corp, tried in this order) that
-- reaches the next still-unprotected comma or the end is protected (marked chr(2));
-- chr(1) marks where every unprotected comma is, since RE2 has no look-ahead.
WITH current_rows AS (
    SELECT * FROM game_snapshots WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY dt DESC, ingestion_timestamp DESC, run_id DESC,
        developer DESC NULLS LAST, publisher DESC NULLS LAST, ccu DESC NULLS LAST) = 1
),
src AS (SELECT appid, ccu, 'dev' AS role, developer AS v FROM current_rows UNION ALL SELECT appid, ccu, 'pub', publisher FROM current_rows),
p0 AS (SELECT appid, ccu, role, v, replace(v, ',', chr(1) || ',') AS t FROM src),
p1 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*\x01,[\s\p{Z}\x0b\x1c-\x1f\x85]*ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p0),
p2 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(llc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p1),
p3 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(inc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p2),
p4 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p3),
p5 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(l\.l\.c\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p4),
p6 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p5),
p7 AS (SELECT appid, ccu, role, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(corp\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p6),
parts AS (SELECT appid, ccu, role, v, list_filter(list_transform(string_split(t, chr(1) || ','), lambda x: regexp_replace(replace(x, chr(2), ', '), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS names FROM p7),
links AS (SELECT DISTINCT p.appid, p.ccu, p.role, u.name AS company FROM parts p, unnest(p.names) AS u(name)),
per_app AS (
    SELECT company, appid, max(ccu) AS ccu, bool_or(role = 'dev') AS dev, bool_or(role = 'pub') AS pub
    FROM links GROUP BY company, appid
)
SELECT company, count(*) FILTER (WHERE dev) AS apps_developed, count(*) FILTER (WHERE pub) AS apps_published,
       count(*) AS apps_total, CAST(coalesce(sum(ccu), 0) AS BIGINT) AS current_ccu
FROM per_app GROUP BY company
