-- Each reversal with the last settled line of its id and currency before it.
SELECT r.file_name, r.line_no, r.transaction_id, r.currency, r.settled_at AS reversed_at,
       r.amount AS reversed_amount, o.processor_reference AS original_reference,
       o.settled_at AS original_at, o.amount AS original_amount,
       date_diff('second', o.settled_at, r.settled_at) AS seconds_between,
       CASE WHEN o.amount IS NULL THEN 'NO_ORIGINAL' WHEN abs(r.amount - o.amount) <= 0.01 THEN 'FULL'
            WHEN r.amount < o.amount THEN 'PARTIAL' ELSE 'EXCESS' END AS extent
FROM (FROM settlements WHERE status = 'REVERSED') r
ASOF LEFT JOIN (FROM settlements WHERE status = 'SETTLED') o
  ON o.transaction_id = r.transaction_id AND o.currency = r.currency AND r.place > o.place
