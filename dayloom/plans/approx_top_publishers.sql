-- Company lists split on commas, keeping legal suffixes attached: each comma before
-- a suffix (co., ltd / llc / inc / ltd / l.l.c / co. / corp, tried in this order) that
-- reaches the next still-unprotected comma or the end is protected (marked chr(2));
-- chr(1) marks where every unprotected comma is, since RE2 has no look-ahead.
WITH apps AS (
    SELECT * FROM game_snapshots
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, appid ORDER BY ingestion_timestamp DESC, run_id DESC,
        publisher DESC NULLS LAST) = 1
),
src AS (SELECT dt, appid, publisher AS v FROM apps),
p0 AS (SELECT dt, appid, v, replace(v, ',', chr(1) || ',') AS t FROM src),
p1 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*\x01,[\s\p{Z}\x0b\x1c-\x1f\x85]*ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p0),
p2 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(llc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p1),
p3 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(inc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p2),
p4 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p3),
p5 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(l\.l\.c\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p4),
p6 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p5),
p7 AS (SELECT dt, appid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(corp\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p6),
parts AS (SELECT dt, appid, v, list_filter(list_transform(string_split(t, chr(1) || ','), lambda x: regexp_replace(replace(x, chr(2), ', '), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS names FROM p7),
links AS (SELECT u.name AS publisher_name FROM parts p, unnest(p.names) AS u(name))
SELECT publisher_name, count(*) AS rows_estimate
FROM links GROUP BY publisher_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM links)
