-- Declared, filed and stored lines per date.
SELECT reference_date, coalesce(r.run_total, 0) AS run_count,
       coalesce(declared, 0)::BIGINT AS declared_total, coalesce(files, 0) AS file_count,
       coalesce(lines, 0) AS file_lines, coalesce(kept, 0) AS processor_results,
       file_lines - declared_total AS declared_gap, file_lines - processor_results AS result_gap,
       declared_gap = 0 AND result_gap = 0 AS is_balanced
FROM (SELECT reference_date, count(*) AS run_total, sum(total_transactions) AS declared
      FROM effective_runs GROUP BY ALL) r
LEFT JOIN (SELECT reference_date, count(*) AS kept FROM effective_results
           WHERE category <> 'UNRECONCILED_INTERNAL' GROUP BY ALL) USING (reference_date)
FULL JOIN (SELECT reference_date, count(DISTINCT file_name) AS files, count(*) AS lines
           FROM settlement_lines WHERE reference_date IS NOT NULL GROUP BY ALL) USING (reference_date)
