-- The whole ledger against the one made from everything before the latest date.
WITH old AS (
    SELECT coalesce(t.transaction_id, s.transaction_id) AS transaction_id, file_name, line_no,
           coalesce(s.reference_date, created_date) AS reference_date,
           coalesce(t.merchant_id, s.merchant_id) AS merchant_id,
           coalesce(t.currency, s.currency) AS currency,
           CASE WHEN t.transaction_id IS NULL THEN 'UNRECONCILED_PROCESSOR'
                WHEN s.transaction_id IS NULL THEN 'UNRECONCILED_INTERNAL'
                WHEN abs(t.amount - s.amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
           t.amount AS internal_amount, s.amount AS processor_amount
    FROM (FROM transactions WHERE created_date < (FROM latest_day)) t
    FULL JOIN (FROM settlements WHERE reference_date < (FROM latest_day)) s
      ON t.transaction_id = s.transaction_id AND s.reference_date - created_date BETWEEN 0 AND 7
),
new AS (
    SELECT transaction_id, file_name, line_no, reference_date, merchant_id, currency, category,
           internal_amount, processor_amount
    FROM ledger
)
SELECT 'ADDED' AS change_kind, * FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT 'REMOVED', * FROM (FROM old EXCEPT FROM new)
