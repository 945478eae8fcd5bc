-- Totals of the daily runs of every calendar date from the first settlement to the last.
SELECT reference_date, currency, category, count(*) AS result_count,
       coalesce(sum(internal_amount), 0)::DECIMAL(28, 2) AS internal_amount,
       coalesce(sum(processor_amount), 0)::DECIMAL(28, 2) AS processor_amount,
       coalesce(sum(difference), 0)::DECIMAL(28, 2) AS difference
FROM daily_results
WHERE reference_date BETWEEN (SELECT min(reference_date) FROM settlements) AND (FROM latest_day)
GROUP BY ALL
