-- Each id's standing by its first settlement.
SELECT transaction_id,
       CASE WHEN lines IS NULL THEN 'AWAITING' WHEN amount IS NULL THEN 'UNKNOWN_ID'
            WHEN first_date - created_date NOT BETWEEN 0 AND 7 THEN 'OUTSIDE_WINDOW'
            WHEN abs(amount - first_amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS standing,
       amount AS internal_amount, first_amount AS processor_amount, first_date AS reference_date,
       coalesce(lines, 0) AS settlement_count, (last_status = 'REVERSED') IS TRUE AS is_reversed
FROM transactions
FULL JOIN (SELECT transaction_id, count(*) AS lines, arg_min(amount, place) AS first_amount,
                  arg_min(reference_date, place) AS first_date, arg_max(status, place) AS last_status
           FROM settlements GROUP BY ALL) USING (transaction_id)
