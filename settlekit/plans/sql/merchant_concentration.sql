-- Merchants ranked by completed volume within each currency.
SELECT *, row_number() OVER ranking AS rank_no,
       amount::DOUBLE / nullif(sum(amount) OVER whole, 0)::DOUBLE AS share,
       (sum(amount) OVER ranking)::DOUBLE / nullif(sum(amount) OVER whole, 0)::DOUBLE AS cumulative_share
FROM (SELECT currency, merchant_id, count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS amount
      FROM transactions WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL GROUP BY ALL)
WINDOW whole AS (PARTITION BY currency),
       ranking AS (PARTITION BY currency ORDER BY amount DESC, merchant_id)
