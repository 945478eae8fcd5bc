-- Results that call a current transaction unknown.
SELECT result_id, run_id, transaction_id, processor_amount, amount AS internal_amount, created_date,
       reference_date,
       CASE WHEN reference_date IS NULL THEN 'UNKNOWN_RUN'
            WHEN reference_date - created_date BETWEEN 0 AND 7 THEN 'IN_WINDOW'
            ELSE 'OUTSIDE_WINDOW' END AS finding
FROM results JOIN transactions USING (transaction_id) LEFT JOIN runs USING (run_id)
WHERE category = 'UNRECONCILED_PROCESSOR'
