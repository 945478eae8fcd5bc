-- Extract rows without a merchant.
SELECT batch, id, op, changed_at, transaction_id, amount, currency
FROM transaction_log WHERE merchant_id IS NULL
