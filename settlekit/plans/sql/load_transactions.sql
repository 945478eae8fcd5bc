-- The current transactions.
SELECT transaction_id, id, merchant_id, amount, currency, status, description, payment_method,
       created_at, updated_at, changed_at, created_date
FROM transactions
