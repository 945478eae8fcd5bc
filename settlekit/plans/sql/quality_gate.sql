-- Each file's lines against its declared total.
WITH filed AS (
    SELECT file_name, count(*) AS lines, count(l.faults) AS faulty, count(place) AS clean,
           bool_or(l.reference_date IS NOT NULL) AS is_dated
    FROM settlement_lines l LEFT JOIN settlements USING (file_name, line_no)
    GROUP BY ALL
)
SELECT file_name, coalesce(lines, 0) AS line_count, coalesce(faulty, 0) AS faulty_lines,
       coalesce(lines - faulty - clean, 0) AS repeat_lines, total_transactions AS declared_total,
       CASE WHEN declared_total <> line_count THEN 'STOP'
            WHEN declared_total IS NULL OR faulty_lines + repeat_lines > 0 THEN 'WARN'
            ELSE 'PASS' END AS verdict,
       CASE WHEN verdict = 'STOP' THEN 0 ELSE coalesce(clean, 0) END AS published_lines
FROM filed FULL JOIN effective_runs USING (file_name)
WHERE is_dated OR run_id IS NOT NULL
