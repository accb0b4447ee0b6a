-- Per table and day: commits that wrote it, the last write, and whether it is now deleted.
WITH per_commit AS (
    SELECT c.table_name, f.dt, c.snapshot_id, c.commit_seq, c.committed_at,
           bool_or(f.status = 1) AS adds, bool_or(f.status = 2) AS dels
    FROM commit_files f JOIN table_commits c ON c.snapshot_id = f.snapshot_id
    WHERE f.dt IS NOT NULL
    GROUP BY ALL
),
per_day AS (
    SELECT table_name, dt,
           count(*) FILTER (WHERE adds) AS times_written,
           max(commit_seq) FILTER (WHERE adds) AS last_written_seq,
           arg_max(committed_at, commit_seq) FILTER (WHERE adds) AS last_written_at
    FROM per_commit GROUP BY table_name, dt
)
SELECT d.*,
       EXISTS (SELECT 1 FROM per_commit p
                WHERE p.table_name = d.table_name AND p.dt = d.dt AND p.dels AND NOT p.adds
                  AND p.commit_seq > coalesce(d.last_written_seq, -1)) AS deleted
FROM per_day d
