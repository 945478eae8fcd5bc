-- Totals of the daily runs of the dates that have settlements.
SELECT reference_date, currency, category, count(*) AS result_count,
       coalesce(sum(internal_amount), 0)::DECIMAL(28, 2) AS internal_amount,
       coalesce(sum(processor_amount), 0)::DECIMAL(28, 2) AS processor_amount
FROM daily_results SEMI JOIN settlements USING (reference_date)
GROUP BY ALL
