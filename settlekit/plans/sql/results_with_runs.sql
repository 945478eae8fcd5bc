-- Current results with their current run, if it is known.
SELECT run_id, result_id, transaction_id, merchant_id, category, internal_amount, processor_amount,
       difference, created_at, results.changed_at, reference_date, file_name, status AS run_status
FROM results LEFT JOIN runs USING (run_id)
