-- Every raw row is read; some are rejected, some written, and the rest are dropped.
SELECT source_name, business_date,
       count(*) FILTER (fate = 'read') AS rows_read,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate = 'read') - count(*) FILTER (fate IN ('rejected', 'written')) AS rows_dropped,
       count(*) FILTER (fate = 'written') AS rows_written,
       count(*) FILTER (fate = 'repaired') AS rows_repaired
FROM (
    SELECT 'transactions' AS source_name, created_date AS business_date, 'read' AS fate
    FROM transaction_log
    UNION ALL SELECT 'transactions', created_date, 'written' FROM transactions
    UNION ALL SELECT 'settlements', reference_date, 'read' FROM settlement_lines
    UNION ALL SELECT 'settlements', reference_date, 'rejected' FROM settlement_lines
              WHERE faults IS NOT NULL
    UNION ALL SELECT 'settlements', reference_date, 'written' FROM settlements
    UNION ALL SELECT 'settlements', reference_date, 'repaired' FROM settlements
              WHERE [raw.transaction_id, raw.merchant_id, raw.amount, raw.currency, raw.settled_at,
                     raw.processor_reference, raw.status]
                    IS DISTINCT FROM
                    [transaction_id, merchant_id, amount::VARCHAR, currency,
                     strftime(settled_at, '%Y-%m-%dT%H:%M:%SZ'), processor_reference, status]
    UNION ALL SELECT 'results', reference_date, 'read'
              FROM reconciliation_results LEFT JOIN runs USING (run_id)
    UNION ALL SELECT 'results', NULL, 'rejected' FROM reconciliation_results ANTI JOIN runs USING (run_id)
    UNION ALL SELECT 'results', reference_date, 'written' FROM effective_results
)
GROUP BY ALL
