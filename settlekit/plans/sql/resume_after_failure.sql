-- The ledger per date; the first half of the dates is completed by the first attempt.
SELECT reference_date,
       if(row_number() OVER (ORDER BY reference_date) <= count(*) OVER () // 2, 1, 2)
           AS completed_in_attempt,
       count(*) AS row_count,
       count(*) FILTER (category = 'MATCHED') AS matched,
       count(*) FILTER (category = 'MISMATCHED') AS mismatched,
       count(*) FILTER (category = 'UNRECONCILED_PROCESSOR') AS unreconciled_processor,
       count(*) FILTER (category = 'UNRECONCILED_INTERNAL') AS unreconciled_internal
FROM ledger
GROUP BY reference_date
