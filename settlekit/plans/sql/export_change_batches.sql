-- The distinct changes, split by their creation time.
SELECT id, op, strftime(c.changed_at, '%Y-%m-%dT%H:%M:%S+00:00') AS changed_at,
       CASE WHEN created_date >= DATE '2025-05-04' THEN 2 ELSE 1 END AS batch,
       transaction_id, merchant_id, amount, currency, status,
       strftime(c.created_at, '%Y-%m-%dT%H:%M:%S+00:00') AS created_at,
       CASE WHEN created_date >= DATE '2025-05-04' THEN c.payment_method END AS payment_method
FROM transaction_changes c
