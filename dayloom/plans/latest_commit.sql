-- Head commit of every table by commit order.
SELECT table_name, snapshot_id, commit_seq, committed_at
FROM table_commits
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY commit_seq DESC) = 1
