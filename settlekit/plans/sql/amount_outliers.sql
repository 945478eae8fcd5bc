-- Amounts more than ten median deviations from their group's median.
WITH centred AS (
    SELECT transaction_id, merchant_id, currency, amount, count(*) OVER account AS group_size,
           quantile_disc(amount, 0.5) OVER account AS median_amount
    FROM transactions WHERE merchant_id IS NOT NULL
    WINDOW account AS (PARTITION BY merchant_id, currency)
),
spread AS (
    SELECT *, quantile_disc(abs(amount - median_amount), 0.5)
                  OVER (PARTITION BY merchant_id, currency)::DECIMAL(18, 2) AS median_deviation
    FROM centred WHERE group_size >= 20
)
SELECT *, (amount - median_amount)::DOUBLE / median_deviation::DOUBLE AS score
FROM spread WHERE median_deviation > 0 AND abs(amount - median_amount) > 10 * median_deviation
