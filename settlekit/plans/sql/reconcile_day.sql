-- The daily run of the latest date that has settlements.
SELECT * FROM daily_results WHERE reference_date = (FROM latest_day)
