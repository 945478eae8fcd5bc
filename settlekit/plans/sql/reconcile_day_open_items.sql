-- The latest daily run, without the unreconciled transactions that an earlier file settled.
SELECT * FROM daily_results
WHERE reference_date = (FROM latest_day)
  AND (category <> 'UNRECONCILED_INTERNAL'
       OR transaction_id NOT IN (SELECT transaction_id FROM settlements))
