-- The whole ledger against the one without the late changes.
WITH internal AS (
    SELECT * FROM transaction_changes WHERE changed_at::DATE - created_date <= 7
    QUALIFY change_no = max(change_no) OVER (PARTITION BY transaction_id) AND op <> 'D'
),
filed AS (FROM settlements),
earlier AS ($ledger_of)
SELECT CASE WHEN o.category IS NULL THEN 'ADDED' WHEN n.category IS NULL THEN 'REMOVED'
            ELSE 'ALTERED' END AS change_kind,
       coalesce(n.transaction_id, o.transaction_id) AS transaction_id, n.file_name, n.line_no,
       coalesce(n.reference_date, o.reference_date) AS reference_date,
       if(n.category IS NULL, o.merchant_id, n.merchant_id) AS merchant_id,
       coalesce(n.currency, o.currency) AS currency, n.processor_amount,
       o.category AS old_category, n.category AS new_category,
       o.internal_amount AS old_internal_amount, n.internal_amount AS new_internal_amount,
       o.internal_status AS old_internal_status, n.internal_status AS new_internal_status
FROM earlier o FULL JOIN ledger n
  ON o.transaction_id = n.transaction_id AND o.file_name IS NOT DISTINCT FROM n.file_name
 AND o.line_no IS NOT DISTINCT FROM n.line_no
WHERE (o.reference_date, o.merchant_id, o.currency, o.category, o.internal_amount, o.internal_status)
      IS DISTINCT FROM
      (n.reference_date, n.merchant_id, n.currency, n.category, n.internal_amount, n.internal_status)
