-- Changes that withdrew or recategorised a result.
SELECT result_id, c.op, c.changed_at, run_id, reference_date, transaction_id, merchant_id,
       internal_amount, processor_amount, old_category,
       if(c.op = 'D', NULL, category) AS new_category,
       CASE WHEN internal_amount IS NULL AND processor_amount IS NULL THEN NULL
            WHEN internal_amount IS NULL THEN 'UNRECONCILED_PROCESSOR'
            WHEN processor_amount IS NULL THEN 'UNRECONCILED_INTERNAL'
            WHEN abs(internal_amount - processor_amount) <= 0.01 THEN 'MATCHED'
            ELSE 'MISMATCHED' END AS amounts_category,
       (new_category = amounts_category) IS TRUE AS is_supported,
       date_diff('second', old_time, c.changed_at) AS seconds_after
FROM (SELECT *, lag(op) OVER history AS old_op, lag(category) OVER history AS old_category,
             lag(changed_at) OVER history AS old_time
      FROM result_changes
      WINDOW history AS (PARTITION BY result_id ORDER BY changed_at, op_rank)) c
LEFT JOIN runs USING (run_id)
WHERE old_op <> 'D' AND (c.op = 'D' OR category <> old_category)
