-- Completed and settled money per day and currency.
SELECT business_date, currency, coalesce(payments, 0) AS internal_count,
       coalesce(paid, 0)::DECIMAL(28, 2) AS internal_amount, coalesce(lines, 0) AS line_count,
       coalesce(reversals, 0) AS reversal_count, coalesce(gross, 0)::DECIMAL(28, 2) AS gross_amount,
       coalesce(reversed, 0)::DECIMAL(28, 2) AS reversed_amount,
       coalesce(gross - reversed, 0)::DECIMAL(28, 2) AS net_amount
FROM (SELECT created_date AS business_date, currency, count(*) AS payments, sum(amount) AS paid
      FROM transactions WHERE status = 'COMPLETED' GROUP BY ALL)
FULL JOIN (SELECT reference_date AS business_date, currency, count(*) AS lines,
                  count(*) FILTER (status = 'REVERSED') AS reversals, sum(gross) AS gross,
                  sum(reversed) AS reversed
           FROM volume_lines GROUP BY ALL) USING (business_date, currency)
