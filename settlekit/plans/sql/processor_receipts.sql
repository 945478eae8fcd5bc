-- The money due from each processor per day and currency.
SELECT *, (net_amount - fee_amount)::DECIMAL(28, 2) AS amount_due,
       gross_amount::DOUBLE
           / nullif(sum(gross_amount) OVER (PARTITION BY business_date, currency), 0)::DOUBLE
           AS gross_share
FROM (
    SELECT reference_date AS business_date, currency, processor, count(status) AS line_count,
           sum(gross)::DECIMAL(28, 2) AS gross_amount,
           sum(reversed)::DECIMAL(28, 2) AS reversed_amount,
           (sum(gross) - sum(reversed))::DECIMAL(28, 2) AS net_amount,
           sum(fee)::DECIMAL(28, 2) AS fee_amount
    FROM (
        SELECT 'MAIN' AS processor, reference_date, currency, status, gross, reversed, 0 AS fee
        FROM volume_lines
        UNION ALL
        SELECT 'PARTNER', reference_date, currency, status, if(status = 'SETTLED', amount, 0),
               if(status = 'REVERSED', amount, 0), 0
        FROM partner_lines
        UNION ALL
        SELECT 'PARTNER', charged_at::DATE, currency, NULL, 0, 0, amount FROM partner_fees
    )
    GROUP BY ALL
)
