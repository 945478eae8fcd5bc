-- Runs and files on every calendar date.
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS reference_date
    FROM (SELECT reference_date AS day FROM runs UNION SELECT reference_date FROM settlement_lines)
),
run_days AS (
    SELECT reference_date, count(run_id) AS run_count,
           count(*) FILTER (status = 'COMPLETED') AS completed_runs,
           count(*) FILTER (status = 'FAILED') AS failed_runs,
           count(*) FILTER (status = 'IN_PROGRESS') AS unfinished_runs,
           max(date_diff('second', started_at, completed_at)) FILTER (status = 'COMPLETED')
               AS longest_seconds
    FROM calendar LEFT JOIN runs USING (reference_date) GROUP BY ALL
),
file_days AS (
    SELECT calendar.reference_date, count(DISTINCT file_name) AS file_count,
           count(DISTINCT file_name) FILTER (run_id IS NULL) AS uncovered_files,
           count(line_no) FILTER (run_id IS NULL) AS uncovered_lines
    FROM calendar LEFT JOIN settlement_lines USING (reference_date)
    LEFT JOIN effective_runs USING (file_name) GROUP BY ALL
)
SELECT *, CASE WHEN run_count = 0 THEN 'NO_RUN' WHEN file_count = 0 THEN 'NO_FILE'
               WHEN uncovered_files > 0 THEN 'INCOMPLETE' ELSE 'OK' END AS health
FROM run_days JOIN file_days USING (reference_date)
