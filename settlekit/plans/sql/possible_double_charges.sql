-- Equal completed charges that follow each other within 120 seconds.
WITH gaps AS (
    SELECT *, date_diff('second', lag(created_at) OVER (PARTITION BY merchant_id, currency, amount
                                                        ORDER BY created_at, transaction_id),
                        created_at) AS gap
    FROM transactions WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL
),
bursts AS (
    SELECT *, last_value(CASE WHEN gap IS NULL OR gap > 120 THEN transaction_id END IGNORE NULLS)
                  OVER (PARTITION BY merchant_id, currency, amount ORDER BY created_at, transaction_id)
              AS first_transaction_id
    FROM gaps
)
SELECT first_transaction_id, merchant_id, currency, amount, min(created_at) AS first_at,
       max(created_at) AS last_at, count(*) AS charge_count,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM bursts GROUP BY 1, 2, 3, 4 HAVING charge_count > 1
