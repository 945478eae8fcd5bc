-- The transactions as they stood at the end of April 2025.
SELECT transaction_id, id, merchant_id, amount, currency, status, created_at, changed_at,
       change_no < change_count AS changed_since
FROM transaction_changes
WHERE changed_at <= TIMESTAMP '2025-04-30 23:59:59'
QUALIFY change_no = max(change_no) OVER (PARTITION BY transaction_id) AND op <> 'D'
