-- The state after both extracts against the state after the first alone.
WITH before AS (
    SELECT * FROM transaction_log WHERE batch = 1
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY changed_at DESC, op_rank DESC, id DESC) = 1 AND op <> 'D'
)
SELECT transaction_id,
       CASE WHEN a.op = 'D' THEN 'DELETED' WHEN b.op IS NULL THEN 'INSERTED'
            WHEN (a.id, a.op, a.changed_at) = (b.id, b.op, b.changed_at) THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS action,
       a.id, a.merchant_id, a.amount, a.currency, a.status, a.payment_method, a.created_at,
       a.changed_at
FROM transaction_changes a LEFT JOIN before b USING (transaction_id)
WHERE change_no = change_count AND (a.op <> 'D' OR b.op IS NOT NULL)
