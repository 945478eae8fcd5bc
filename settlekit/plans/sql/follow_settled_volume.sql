-- Volume lines per hour of settlement.
SELECT date_trunc('hour', settled_at) AS hour_start, currency, status, count(*) AS line_count,
       sum(v.amount)::DECIMAL(28, 2) AS amount, max(v.amount) AS largest_amount
FROM volume_lines v
GROUP BY ALL
