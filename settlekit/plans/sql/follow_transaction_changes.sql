-- The current transactions.
SELECT transaction_id, id, merchant_id, amount, currency, status, payment_method, created_at,
       changed_at
FROM transactions
