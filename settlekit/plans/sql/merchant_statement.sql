-- Each merchant's volume lines with the running net.
SELECT merchant_id, currency, row_number() OVER account AS entry_no, transaction_id, settled_at,
       status, amount, (gross - reversed)::DECIMAL(18, 2) AS movement,
       sum(gross - reversed) OVER account::DECIMAL(28, 2) AS balance
FROM volume_lines WHERE merchant_id IS NOT NULL
WINDOW account AS (PARTITION BY merchant_id, currency ORDER BY place)
