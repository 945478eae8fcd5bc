-- Material changes, each with the last result completed before it.
SELECT n.id AS change_id, n.op, n.changed_at, n.transaction_id,
       CASE WHEN n.op = 'D' THEN 'DELETED' WHEN o.op = 'D' THEN 'RESTORED' ELSE 'ALTERED' END AS change_kind,
       if(o.op = 'D', NULL, o.amount) AS old_amount, if(n.op = 'D', NULL, n.amount) AS new_amount,
       if(o.op = 'D', NULL, o.currency) AS old_currency, if(n.op = 'D', NULL, n.currency) AS new_currency,
       if(o.op = 'D', NULL, o.status) AS old_status, if(n.op = 'D', NULL, n.status) AS new_status,
       if(o.op = 'D', NULL, o.merchant_id) AS old_merchant_id,
       if(n.op = 'D', NULL, n.merchant_id) AS new_merchant_id,
       result_id, r.run_id, category, completed_at AS reconciled_at
FROM transaction_changes n
JOIN transaction_changes o ON o.transaction_id = n.transaction_id AND o.change_no = n.change_no - 1
JOIN effective_results r ON r.transaction_id = n.transaction_id
JOIN runs ON runs.run_id = r.run_id AND completed_at < n.changed_at
WHERE (n.op = 'D') <> (o.op = 'D')
   OR n.op <> 'D' AND (n.amount <> o.amount OR n.currency <> o.currency OR n.status <> o.status
                       OR n.merchant_id IS DISTINCT FROM o.merchant_id)
QUALIFY row_number() OVER (PARTITION BY n.id, n.op, n.changed_at
                           ORDER BY completed_at DESC, result_id DESC) = 1
