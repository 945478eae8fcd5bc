-- Transactions without a merchant, and the merchants that their settlements name.
SELECT *, (recovered_merchant_id IN (SELECT merchant_id FROM merchants)) IS TRUE AS is_registered
FROM (SELECT transaction_id, created_date, t.amount, t.currency,
             arg_min(s.merchant_id, place) AS recovered_merchant_id,
             count(DISTINCT s.merchant_id) AS merchants_named
      FROM transactions t LEFT JOIN settlements s USING (transaction_id)
      WHERE t.merchant_id IS NULL GROUP BY ALL)
