-- The distinct changes of each run by operation.
SELECT run_id, (SELECT count(*) FROM reconciliation_runs WHERE id = run_id) AS raw_rows,
       count(*) FILTER (op = 'I') AS insert_count, count(*) FILTER (op = 'U') AS update_count,
       count(*) FILTER (op = 'D') AS delete_count,
       CASE WHEN delete_count > 0 THEN 'DELETED' WHEN insert_count = 0 THEN 'NO_INSERT'
            WHEN update_count = 0 THEN 'UNFINISHED' WHEN count(*) = 2 THEN 'BALANCED'
            ELSE 'EXTRA_CHANGES' END AS finding,
       arg_max(status, change_no) AS last_status, max(changed_at) AS last_changed_at
FROM run_changes
GROUP BY run_id
