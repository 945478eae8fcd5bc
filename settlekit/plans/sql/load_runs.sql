-- The current runs, numbered within their file.
SELECT run_id, reference_date, file_name, status, total_transactions, started_at, completed_at,
       date_diff('second', started_at, completed_at) AS duration_seconds,
       row_number() OVER (PARTITION BY file_name ORDER BY started_at, run_id)::INT AS attempt,
       run_id IN (SELECT run_id FROM effective_runs) AS is_effective
FROM runs
