-- Days of the silver table changed after the serving copy's cursor, up to the head.
WITH cursors AS (
    SELECT * FROM replication_state
    QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY state_seq DESC) = 1
),
heads AS (
    SELECT * FROM table_commits
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY commit_seq DESC) = 1
),
positions AS (
    SELECT k.source, k.target, k.last_snapshot_id AS start_snapshot_id,
           c.commit_seq AS cursor_seq, c.committed_at AS cursor_at,
           h.snapshot_id AS head_snapshot_id, h.commit_seq AS head_seq, h.committed_at AS head_at
    FROM cursors k
    LEFT JOIN table_commits c ON c.table_name = k.source AND c.snapshot_id = k.last_snapshot_id
    LEFT JOIN heads h ON h.table_name = k.source
),
added AS (
    SELECT DISTINCT c.table_name, c.commit_seq, f.dt
    FROM commit_files f JOIN table_commits c ON c.snapshot_id = f.snapshot_id
    WHERE f.status = 1 AND f.dt IS NOT NULL
)
SELECT DISTINCT a.dt
FROM positions p JOIN added a ON a.table_name = p.source
WHERE p.source = 'lake.catalog.game_snapshots' AND p.target = 'analytics.game_snapshots'
  AND (p.cursor_seq IS NULL OR a.commit_seq > p.cursor_seq) AND a.commit_seq <= p.head_seq
