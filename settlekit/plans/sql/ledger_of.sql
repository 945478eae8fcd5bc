-- The ledger of the relations named internal and filed.
SELECT coalesce(t.transaction_id, s.transaction_id) AS transaction_id, file_name, line_no,
       coalesce(s.reference_date, created_date) AS reference_date,
       coalesce(t.merchant_id, s.merchant_id) AS merchant_id,
       coalesce(t.currency, s.currency) AS currency,
       CASE WHEN t.transaction_id IS NULL THEN 'UNRECONCILED_PROCESSOR'
            WHEN s.transaction_id IS NULL THEN 'UNRECONCILED_INTERNAL'
            WHEN abs(t.amount - s.amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
       t.amount AS internal_amount, s.amount AS processor_amount, t.status AS internal_status
FROM internal t FULL JOIN filed s
  ON t.transaction_id = s.transaction_id AND s.reference_date - created_date BETWEEN 0 AND 7
