-- Reversals without a current transaction.
SELECT * EXCLUDE (raw, faults, place, status),
       transaction_id IN (SELECT transaction_id FROM transaction_log) AS was_deleted,
       transaction_id IN (SELECT transaction_id FROM settlements WHERE status = 'SETTLED')
           AS has_settled_line
FROM settlements ANTI JOIN transactions USING (transaction_id)
WHERE status = 'REVERSED'
