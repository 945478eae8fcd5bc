-- Settlements filed more than seven days after their transaction's creation.
SELECT file_name, line_no, transaction_id, coalesce(t.merchant_id, s.merchant_id) AS merchant_id,
       t.currency, created_date, reference_date, (reference_date - created_date)::INT AS lag_days,
       t.amount AS internal_amount, s.amount AS processor_amount, s.status AS processor_status,
       abs(t.amount - s.amount) <= 0.01 AS within_tolerance,
       settled_at::DATE - created_date <= 7 AS only_filed_late
FROM transactions t JOIN settlements s USING (transaction_id)
WHERE lag_days > 7
