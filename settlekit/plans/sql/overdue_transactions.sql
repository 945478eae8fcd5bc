-- Completed transactions unsettled more than 48 hours before the end of the latest date.
SELECT transaction_id, merchant_id, trade_name, amount, currency, t.created_at,
       t.created_at + INTERVAL 48 HOUR AS expected_by, created_date + 7 AS window_last_date,
       date_diff('second', expected_by, (latest_date + 1)::TIMESTAMP) // 3600 AS hours_overdue,
       window_last_date < latest_date + 1 AS window_closed
FROM transactions t ANTI JOIN settlements USING (transaction_id)
JOIN latest_day ON t.created_at + INTERVAL 48 HOUR < latest_date + 1
LEFT JOIN merchants USING (merchant_id)
WHERE status = 'COMPLETED'
