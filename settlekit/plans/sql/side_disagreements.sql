-- Pairs that disagree on merchant, currency, status or time order.
SELECT file_name, line_no, transaction_id,
       CASE WHEN abs(t.amount - s.amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
       t.merchant_id AS internal_merchant_id, s.merchant_id AS processor_merchant_id,
       t.currency AS internal_currency, s.currency AS processor_currency, t.status AS internal_status,
       (t.merchant_id <> s.merchant_id) IS TRUE AS merchant_differs,
       t.currency <> s.currency AS currency_differs,
       s.status = 'SETTLED' AND t.status <> 'COMPLETED' AS settled_not_completed,
       settled_at < created_at AS settled_before_created
FROM transactions t JOIN settlements s USING (transaction_id)
WHERE reference_date - created_date BETWEEN 0 AND 7
  AND (merchant_differs OR currency_differs OR settled_not_completed OR settled_before_created)
