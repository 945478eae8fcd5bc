-- Each change but a delete, valid until the next change.
SELECT c.transaction_id,
       row_number() OVER (PARTITION BY c.transaction_id ORDER BY c.change_no)::INT AS version_no,
       c.id, c.op, c.merchant_id, c.amount, c.currency, c.status, c.payment_method,
       c.changed_at AS valid_from, n.changed_at AS valid_to, n.op IS NULL AS is_current,
       n.op IS NOT DISTINCT FROM 'D' AS ended_by_delete
FROM transaction_changes c
LEFT JOIN transaction_changes n ON n.transaction_id = c.transaction_id AND n.change_no = c.change_no + 1
WHERE c.op <> 'D'
