-- Both extracts as one typed log, repeated rows kept.
SELECT id, transaction_id, merchant_id, amount, currency, status, description, created_at,
       updated_at, op, changed_at, batch, payment_method, created_date
FROM transaction_log
