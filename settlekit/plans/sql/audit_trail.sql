-- Changes, then settlements, then results of each transaction.
SELECT transaction_id,
       row_number() OVER (PARTITION BY transaction_id ORDER BY stage_no, place)::INT AS step_no,
       * EXCLUDE (transaction_id, stage_no, place)
FROM (
    SELECT transaction_id, 1 AS stage_no, change_no AS place, 'CHANGE' AS stage,
           changed_at AS event_at, id AS source_id, op, status AS outcome, amount,
           NULL::VARCHAR AS file_name, NULL::BIGINT AS run_id, NULL::VARCHAR AS run_status
    FROM transaction_changes
    UNION ALL
    SELECT transaction_id, 2, place, 'SETTLEMENT', settled_at, line_no, NULL, status, amount,
           file_name, NULL, NULL
    FROM settlements
    UNION ALL
    SELECT transaction_id, 3, row_number() OVER (ORDER BY r.changed_at, op_rank, result_id), 'RESULT',
           r.changed_at, result_id, r.op, category, coalesce(processor_amount, internal_amount),
           file_name, run_id, status
    FROM result_changes r LEFT JOIN runs USING (run_id)
)
