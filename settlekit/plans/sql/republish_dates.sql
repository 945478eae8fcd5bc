-- Each date's results of all current runs, and those of them that are effective.
SELECT reference_date,
       reference_date IN (SELECT reference_date FROM runs ANTI JOIN effective_runs USING (run_id))
           AS republished,
       count(*) AS rows_before,
       count(*) FILTER (is_effective) AS rows_after,
       count(*) FILTER (is_effective AND category <> 'MATCHED') AS discrepancies_after
FROM (SELECT *, run_id IN (SELECT run_id FROM effective_runs) AS is_effective
      FROM results JOIN runs USING (run_id))
GROUP BY reference_date
