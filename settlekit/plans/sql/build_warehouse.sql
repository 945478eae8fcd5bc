-- The rows of each warehouse table by business date.
SELECT table_name, business_date, count(*) AS row_count
FROM (
    SELECT 'dim_merchant' AS table_name, NULL::DATE AS business_date FROM merchants
    UNION ALL SELECT 'dim_run', reference_date FROM runs
    UNION ALL SELECT 'fact_transaction', created_date FROM transactions
    UNION ALL SELECT 'fact_settlement', reference_date FROM settlements
    UNION ALL SELECT 'fact_result', reference_date FROM effective_results
    UNION ALL SELECT 'quarantine', reference_date FROM settlement_lines WHERE faults IS NOT NULL
    UNION ALL SELECT DISTINCT 'operations_daily', reference_date FROM effective_results
    UNION ALL SELECT 'finance_daily', created_date
              FROM (SELECT created_date, currency FROM transactions WHERE status = 'COMPLETED'
                    UNION SELECT reference_date, currency FROM volume_lines)
    UNION ALL SELECT 'compliance_history', changed_at::DATE FROM transaction_changes
)
GROUP BY ALL
