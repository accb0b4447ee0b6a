-- Company lists split on commas, keeping legal suffixes attached: each comma before
-- a suffix (co., ltd / llc / inc / ltd / l.l.c / co. / corp, tried in this order) that
-- reaches the next still-unprotected comma or the end is protected (marked chr(2));
-- chr(1) marks where every unprotected comma is, since RE2 has no look-ahead.
WITH RECURSIVE keyed AS (SELECT row_number() OVER () AS rid, developer, publisher FROM game_snapshots WHERE appid IS NOT NULL),
src AS (SELECT rid, developer AS v FROM keyed UNION ALL SELECT rid, publisher FROM keyed),
p0 AS (SELECT rid, v, replace(v, ',', chr(1) || ',') AS t FROM src),
p1 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*\x01,[\s\p{Z}\x0b\x1c-\x1f\x85]*ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p0),
p2 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(llc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p1),
p3 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(inc\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p2),
p4 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(ltd\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p3),
p5 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(l\.l\.c\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p4),
p6 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(co\.[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p5),
p7 AS (SELECT rid, v, replace(regexp_replace(t, ',[\s\p{Z}\x0b\x1c-\x1f\x85]*(corp\.?[\s\p{Z}\x0b\x1c-\x1f\x85]*(?:\x01|$))', chr(2) || '\1', 'g'), chr(1) || chr(2), chr(2)) AS t FROM p6),
parts AS (SELECT rid, v, list_filter(list_transform(string_split(t, chr(1) || ','), lambda x: regexp_replace(replace(x, chr(2), ', '), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS names FROM p7),
names AS (SELECT DISTINCT p.rid, u.name FROM parts p, unnest(p.names) AS u(name)),
anchors AS (SELECT rid, min(name) AS anchor FROM names GROUP BY rid),
edges AS (
    SELECT DISTINCT a.anchor AS src, n.name AS dst FROM names n JOIN anchors a ON a.rid = n.rid WHERE n.name <> a.anchor
    UNION
    SELECT DISTINCT n.name, a.anchor FROM names n JOIN anchors a ON a.rid = n.rid WHERE n.name <> a.anchor
),
nodes AS (SELECT DISTINCT name FROM names),
reach(node, label) AS (
    SELECT name, name FROM nodes
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labelled AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS company, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
