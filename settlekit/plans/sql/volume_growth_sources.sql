-- Each merchant's month beside the month before.
WITH monthly AS (
    SELECT merchant_id, currency, date_trunc('month', created_date)::DATE AS month, sum(amount) AS paid
    FROM transactions WHERE status = 'COMPLETED' GROUP BY ALL
),
compared AS (
    SELECT coalesce(n.merchant_id, p.merchant_id) AS merchant_id,
           coalesce(n.currency, p.currency) AS currency,
           coalesce(n.month, p.month + INTERVAL 1 MONTH)::DATE AS month_start,
           n.paid AS later, p.paid AS earlier
    FROM monthly n FULL JOIN monthly p
      ON n.merchant_id IS NOT DISTINCT FROM p.merchant_id AND n.currency = p.currency
     AND n.month = p.month + INTERVAL 1 MONTH
)
SELECT month_start, currency, primary_cnae, count(later) AS active_merchants,
       count(*) FILTER (earlier IS NULL) AS gained_merchants,
       count(*) FILTER (later IS NULL) AS lost_merchants,
       coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS prior_amount,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS gained_amount,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DECIMAL(28, 2) AS grown_amount,
       coalesce(sum(earlier - later) FILTER (later < earlier), 0)::DECIMAL(28, 2) AS shrunk_amount,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS lost_amount,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS amount
FROM compared LEFT JOIN merchants USING (merchant_id)
WHERE month_start <= (SELECT max(month) FROM monthly)
GROUP BY ALL
