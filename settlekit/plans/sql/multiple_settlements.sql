-- Ids with several settled lines in one currency.
WITH paid AS (
    SELECT transaction_id, currency, count(*) AS line_count,
           count(v.place) AS payout_count, sum(v.amount)::DECIMAL(28, 2) AS paid_amount,
           min(s.reference_date) AS first_date, max(s.reference_date) AS last_date
    FROM settlements s LEFT JOIN volume_lines v USING (transaction_id, currency, file_name, line_no)
    WHERE s.status = 'SETTLED' GROUP BY ALL HAVING line_count > 1
)
SELECT transaction_id, currency, line_count, payout_count, paid_amount, amount AS internal_amount,
       first_date, last_date,
       CASE WHEN payout_count = 1 THEN 'RESENT' WHEN amount IS NULL THEN 'NO_TRANSACTION'
            WHEN abs(paid_amount - amount) <= 0.01 THEN 'SPLIT'
            WHEN paid_amount > amount THEN 'OVERPAID' ELSE 'UNDERPAID' END AS finding
FROM paid LEFT JOIN transactions USING (transaction_id, currency)
