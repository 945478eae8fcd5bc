-- The results of each file's last two completed runs side by side.
WITH reruns AS (
    SELECT file_name, lag(run_id) OVER turn AS old_run_id, run_id AS new_run_id
    FROM runs WHERE status = 'COMPLETED'
    WINDOW turn AS (PARTITION BY file_name ORDER BY started_at, run_id)
    QUALIFY old_run_id IS NOT NULL AND lead(run_id) OVER turn IS NULL
),
outcomes AS (
    FROM results QUALIFY result_id = max(result_id) OVER (PARTITION BY run_id, transaction_id)
)
SELECT file_name, transaction_id,
       CASE WHEN o.category IS NULL THEN 'ADDED' WHEN n.category IS NULL THEN 'REMOVED'
            ELSE 'ALTERED' END AS change_kind,
       old_run_id, new_run_id, o.category AS old_category, n.category AS new_category,
       o.internal_amount AS old_internal_amount, n.internal_amount AS new_internal_amount,
       o.processor_amount AS old_processor_amount, n.processor_amount AS new_processor_amount
FROM (FROM outcomes JOIN reruns ON run_id = old_run_id) o
FULL JOIN (FROM outcomes JOIN reruns ON run_id = new_run_id) n
     USING (file_name, transaction_id, old_run_id, new_run_id)
WHERE (o.category, o.internal_amount, o.processor_amount)
      IS DISTINCT FROM (n.category, n.internal_amount, n.processor_amount)
