-- The ledger against the settlements of both processors.
WITH everyone AS (
    SELECT *, 'MAIN' AS processor FROM settlements
    UNION ALL BY NAME
    SELECT *, 'PARTNER' AS processor FROM partner_lines
)
SELECT coalesce(t.transaction_id, s.transaction_id) AS transaction_id,
       processor, file_name, line_no, entry_id,
       coalesce(s.reference_date, created_date) AS reference_date,
       coalesce(t.merchant_id, s.merchant_id) AS merchant_id,
       coalesce(t.currency, s.currency) AS currency,
       CASE WHEN t.transaction_id IS NULL THEN 'UNRECONCILED_PROCESSOR'
            WHEN s.transaction_id IS NULL THEN 'UNRECONCILED_INTERNAL'
            WHEN abs(t.amount - s.amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
       t.amount AS internal_amount, s.amount AS processor_amount,
       abs(t.amount - s.amount)::DECIMAL(18, 2) AS difference,
       coalesce(t.transaction_id, s.transaction_id) IN (
           SELECT transaction_id FROM everyone WHERE status = 'SETTLED'
           GROUP BY ALL HAVING count(DISTINCT processor) = 2) AS settled_by_both
FROM transactions t FULL JOIN everyone s
  ON t.transaction_id = s.transaction_id AND s.reference_date - created_date BETWEEN 0 AND 7
