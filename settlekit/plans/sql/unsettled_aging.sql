-- Transactions without a settlement, by their age on the latest date.
SELECT (latest_date - created_date)::INT AS age_days, currency, status,
       latest_date - created_date > 7 AS is_overdue, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS amount, count(DISTINCT merchant_id) AS merchant_count
FROM transactions ANTI JOIN settlements USING (transaction_id)
JOIN latest_day ON created_date <= latest_date
GROUP BY ALL
