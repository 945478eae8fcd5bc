-- The violations of each standard rule.
SELECT 'merchant_null' AS rule_name, 'WARN' AS severity, count(*) AS checked,
       count(*) FILTER (merchant_id IS NULL) AS violations
FROM transactions
UNION ALL
SELECT 'merchant_unknown', 'WARN', count(*), count(t.merchant_id) - count(m.merchant_id)
FROM transactions t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
UNION ALL
SELECT 'status_unknown', 'STOP', count(*),
       count(*) FILTER (status NOT IN ('COMPLETED', 'PENDING', 'FAILED'))
FROM transactions
UNION ALL
SELECT 'amount_not_positive', 'WARN', count(*), count(*) FILTER (amount <= 0) FROM transactions
UNION ALL
SELECT 'run_unknown', 'WARN', count(*), count(*) FILTER (status IS NULL)
FROM results LEFT JOIN runs USING (run_id)
UNION ALL
SELECT 'category_unknown', 'STOP', count(*),
       count(*) FILTER (category NOT IN ('MATCHED', 'MISMATCHED', 'UNRECONCILED_PROCESSOR',
                                         'UNRECONCILED_INTERNAL'))
FROM results
UNION ALL
SELECT 'null_pattern', 'WARN', count(*),
       count(*) FILTER ((internal_amount IS NULL) <> (category = 'UNRECONCILED_PROCESSOR')
                        OR (processor_amount IS NULL) <> (category = 'UNRECONCILED_INTERNAL'))
FROM results
UNION ALL
SELECT 'difference_wrong', 'WARN', count(*),
       count(*) FILTER (difference IS DISTINCT FROM abs(internal_amount - processor_amount))
FROM results
UNION ALL
SELECT 'tolerance_wrong', 'WARN', count(*),
       count(*) FILTER (category = 'MATCHED' AND abs(internal_amount - processor_amount) > 0.01
                        OR category = 'MISMATCHED' AND abs(internal_amount - processor_amount) <= 0.01)
FROM results
UNION ALL
SELECT 'reference_shared', 'WARN', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(processor_reference) OVER (PARTITION BY processor_reference) AS uses
      FROM settlements)
UNION ALL
SELECT 'misfiled', 'WARN', count(*), count(*) FILTER (settled_at::DATE <> reference_date)
FROM settlements
