-- Current transactions per month, currency and payment method.
SELECT month_start, currency, method_label, count(*) AS transaction_count,
       sum(completed)::DECIMAL(28, 2) AS completed_amount,
       sum(completed)::DOUBLE
           / nullif(sum(sum(completed)) OVER (PARTITION BY month_start, currency), 0)::DOUBLE
           AS amount_share,
       count(*) FILTER (status = 'FAILED') / count(*) AS failure_rate,
       count(*) FILTER (is_matched) / count(*) AS match_rate
FROM (SELECT *, date_trunc('month', created_date)::DATE AS month_start,
             if(batch = 1, 'NOT_CAPTURED', coalesce(payment_method, 'UNKNOWN')) AS method_label,
             if(status = 'COMPLETED', amount, 0) AS completed,
             transaction_id IN (SELECT transaction_id FROM ledger WHERE category = 'MATCHED') AS is_matched
      FROM transactions)
GROUP BY 1, 2, 3
