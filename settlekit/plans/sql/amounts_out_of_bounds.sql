-- Transactions outside 0.50 to 500,000.00.
SELECT transaction_id, merchant_id, currency, amount,
       CASE WHEN amount < 0.50 THEN 'LOW' ELSE 'HIGH' END AS breach,
       greatest(0.50, least(500000, amount))::DECIMAL(18, 2) AS bounded_amount,
       (bounded_amount - amount)::DECIMAL(18, 2) AS adjustment
FROM transactions WHERE amount NOT BETWEEN 0.50 AND 500000
