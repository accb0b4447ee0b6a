-- Current cursor of every source and target pair.
SELECT source, target, last_snapshot_id, last_replicated_at, last_snapshot_id IS NULL AS first_run
FROM replication_state
QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY state_seq DESC) = 1
