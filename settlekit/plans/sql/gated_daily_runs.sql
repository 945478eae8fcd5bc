-- A first run for each date, over the files that agree with their declared totals.
WITH files AS (
    SELECT file_name, l.reference_date, count(*) AS line_count,
           (max(total_transactions) <> count(*)) IS TRUE AS is_stopped
    FROM settlement_lines l LEFT JOIN effective_runs USING (file_name)
    WHERE l.reference_date IS NOT NULL
    GROUP BY file_name, l.reference_date
),
days AS (
    SELECT reference_date, row_number() OVER (ORDER BY reference_date) AS run_id,
           if(bool_and(is_stopped), 'FAILED', 'COMPLETED') AS status,
           count(*) FILTER (NOT is_stopped) AS accepted_files,
           count(*) FILTER (is_stopped) AS stopped_files,
           coalesce(sum(line_count) FILTER (NOT is_stopped), 0)::BIGINT AS accepted_lines
    FROM files GROUP BY reference_date
),
usable AS (
    SELECT DISTINCT reference_date, transaction_id, merchant_id, amount, currency, settled_at,
                    processor_reference, status, is_stopped
    FROM settlement_lines JOIN files USING (file_name, reference_date) WHERE faults IS NULL
),
outcomes AS (
    SELECT reference_date, transaction_id, t.amount AS internal, s.amount AS processor
    FROM (SELECT reference_date, transaction_id, amount FROM transactions JOIN days
          ON days.status = 'COMPLETED' AND reference_date - created_date BETWEEN 0 AND 7) t
    FULL JOIN (FROM usable WHERE NOT is_stopped) s USING (reference_date, transaction_id)
)
SELECT days.*,
       count(*) FILTER (abs(internal - processor) <= 0.01) AS matched,
       count(*) FILTER (abs(internal - processor) > 0.01) AS mismatched,
       count(processor) FILTER (internal IS NULL) AS unreconciled_processor,
       count(internal) FILTER (processor IS NULL) AS unreconciled_internal,
       count(internal) FILTER (processor IS NULL AND is_stopped) AS held_transactions
FROM days LEFT JOIN outcomes USING (reference_date)
LEFT JOIN (SELECT DISTINCT reference_date, transaction_id, is_stopped FROM usable WHERE is_stopped)
     USING (reference_date, transaction_id)
GROUP BY ALL
