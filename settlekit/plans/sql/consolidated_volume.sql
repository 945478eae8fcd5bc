-- Settled volume rolled up inside each currency.
SELECT CASE grouping(month_start, primary_cnae, merchant_id)
           WHEN 0 THEN 'MERCHANT' WHEN 1 THEN 'INDUSTRY' WHEN 3 THEN 'MONTH' ELSE 'CURRENCY'
       END AS level_name,
       currency, month_start, primary_cnae, merchant_id, count(*) AS line_count,
       sum(gross)::DECIMAL(28, 2) AS gross_amount, sum(reversed)::DECIMAL(28, 2) AS reversed_amount,
       sum(gross - reversed)::DECIMAL(28, 2) AS net_amount
FROM (SELECT *, date_trunc('month', reference_date)::DATE AS month_start FROM volume_lines)
LEFT JOIN merchants USING (merchant_id)
GROUP BY currency, ROLLUP (month_start, primary_cnae, merchant_id)
