-- What the next sync of every pair would do and which days it would copy.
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
),
decided AS (
    SELECT *,
           CASE WHEN head_snapshot_id IS NULL THEN 'error'
                WHEN start_snapshot_id = head_snapshot_id THEN 'up_to_date'
                WHEN cursor_seq IS NULL THEN 'full'
                ELSE 'incremental' END AS action
    FROM positions
)
SELECT d.source, d.target, d.start_snapshot_id, d.head_snapshot_id, d.action,
       CASE WHEN d.action = 'incremental' THEN
           coalesce((SELECT list_sort(list(DISTINCT a.dt)) FROM added a
                      WHERE a.table_name = d.source AND a.commit_seq > d.cursor_seq AND a.commit_seq <= d.head_seq),
                    CAST([] AS VARCHAR[]))
       END AS days
FROM decided d
