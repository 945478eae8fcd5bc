-- Effective results per date and category.
SELECT reference_date, count(*) AS result_count,
       count(*) FILTER (category = 'MATCHED') AS matched,
       count(*) FILTER (category = 'MISMATCHED') AS mismatched,
       count(*) FILTER (category = 'UNRECONCILED_PROCESSOR') AS unreconciled_processor,
       count(*) FILTER (category = 'UNRECONCILED_INTERNAL') AS unreconciled_internal,
       count(*) FILTER (category <> 'MATCHED') / count(*) AS discrepancy_rate,
       count(DISTINCT merchant_id) FILTER (category <> 'MATCHED') AS merchants_affected
FROM effective_results
GROUP BY ALL
