-- How many of each date's completed transactions had settled after 0 to 15 days.
SELECT created_date AS cohort_date, days::INT AS days_after,
       count(DISTINCT transaction_id) AS cohort_size,
       count(DISTINCT transaction_id) FILTER (reference_date <= created_date + days::INT) AS settled_count,
       settled_count / cohort_size AS settled_share
FROM transactions t LEFT JOIN settlements USING (transaction_id), range(16) horizon(days)
WHERE t.status = 'COMPLETED' AND created_date + days::INT <= (FROM latest_day)
GROUP BY created_date, days
