-- The partner's fees beside what it settled and reversed.
SELECT *, (settled_amount - reversed_amount - fee_amount)::DECIMAL(28, 2) AS amount_after_fees,
       fee_amount::DOUBLE / nullif(settled_amount, 0)::DOUBLE AS fee_rate
FROM (
    SELECT merchant_id, date_trunc('month', settled_at)::DATE AS month_start, currency,
           count(*) FILTER (status = 'FEE') AS fee_count,
           coalesce(sum(amount) FILTER (status = 'FEE'), 0)::DECIMAL(28, 2) AS fee_amount,
           count(*) FILTER (status = 'SETTLED') AS settled_count,
           coalesce(sum(amount) FILTER (status = 'SETTLED'), 0)::DECIMAL(28, 2) AS settled_amount,
           coalesce(sum(amount) FILTER (status = 'REVERSED'), 0)::DECIMAL(28, 2) AS reversed_amount
    FROM (
        SELECT entry_id, merchant_id, amount, currency, settled_at, status FROM partner_lines
        UNION
        SELECT entry_id, merchant_id, amount, currency, charged_at, 'FEE' FROM partner_fees
    )
    GROUP BY ALL
)
