-- Ten checks on the raw rows.
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (
    SELECT 'empty_sources' AS check_name, count(*) FILTER (size = 0) AS violations
    FROM (SELECT count(*) AS size FROM transactions_batch_1
          UNION ALL SELECT count(*) FROM transactions_batch_2
          UNION ALL SELECT count(*) FROM settlement_rows
          UNION ALL SELECT count(*) FROM reconciliation_runs
          UNION ALL SELECT count(*) FROM reconciliation_results
          UNION ALL SELECT count(*) FROM enterprise_company)
    UNION ALL
    SELECT 'schema_drift',
           ('payment_method' IN (SELECT column_name FROM (DESCRIBE transactions_batch_1))
            OR 'payment_method' NOT IN (SELECT column_name FROM (DESCRIBE transactions_batch_2)))::INT
    UNION ALL
    SELECT 'category_mix', count(*) FILTER (share IS NULL OR share NOT BETWEEN low AND high)
    FROM (VALUES ('MATCHED', 0.78, 0.92), ('MISMATCHED', 0.01, 0.10),
                 ('UNRECONCILED_PROCESSOR', 0.01, 0.10), ('UNRECONCILED_INTERNAL', 0.01, 0.10)
         ) bounds(category, low, high)
    LEFT JOIN (SELECT category, count(*) / sum(count(*)) OVER () AS share
               FROM reconciliation_results GROUP BY category) USING (category)
    UNION ALL
    SELECT 'run_balance', abs(count(*) FILTER (op = 'I') - count(*) FILTER (op = 'U'))
    FROM reconciliation_runs
    UNION ALL
    SELECT 'false_orphans', count(*)
    FROM reconciliation_results SEMI JOIN transaction_log USING (transaction_id)
    WHERE category = 'UNRECONCILED_PROCESSOR'
    UNION ALL SELECT 'null_merchants', count(*) FROM transaction_log WHERE merchant_id IS NULL
    UNION ALL SELECT 'missing_z', count(*) FROM settlement_rows WHERE settled_at NOT LIKE '%Z'
    UNION ALL SELECT 'comma_amounts', count(*) FROM settlement_rows WHERE amount LIKE '%,%'
    UNION ALL
    SELECT 'merchant_case', count(*) FROM settlement_rows WHERE merchant_id <> upper(merchant_id)
    UNION ALL
    SELECT 'orphan_reversals', count(transaction_id)
    FROM settlement_rows ANTI JOIN transaction_log USING (transaction_id)
    WHERE status = 'REVERSED'
)
