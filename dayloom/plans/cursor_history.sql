-- Every cursor write with its commit position, whether it moved, and which is current.
SELECT r.source, r.target, r.state_seq, r.last_snapshot_id, c.commit_seq,
       CASE WHEN lag(r.state_seq) OVER w IS NULL THEN TRUE
            ELSE r.last_snapshot_id IS DISTINCT FROM lag(r.last_snapshot_id) OVER w END AS moved,
       r.state_seq = max(r.state_seq) OVER (PARTITION BY r.source, r.target) AS is_current
FROM replication_state r
LEFT JOIN table_commits c ON c.table_name = r.source AND c.snapshot_id = r.last_snapshot_id
WINDOW w AS (PARTITION BY r.source, r.target ORDER BY r.state_seq)
