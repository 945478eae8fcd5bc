-- The least merchant that each one can reach through shared owners.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT merchant_id, digits[:8] AS holder
    FROM (SELECT merchant_id, regexp_replace(tax_document, '[^0-9]', '', 'g') AS digits
          FROM merchant_changes)
    WHERE length(digits) = 14
),
reach AS (
    SELECT DISTINCT merchant_id, merchant_id AS other FROM merchant_changes
    UNION
    SELECT reach.merchant_id, b.merchant_id
    FROM reach JOIN holdings a ON a.merchant_id = other JOIN holdings b USING (holder)
)
SELECT merchant_id, group_id, count(*) OVER whole AS group_size,
       merchant_id IN (SELECT merchant_id FROM merchants) AS is_current,
       coalesce(sum(volume) OVER whole, 0)::DECIMAL(28, 2) AS group_brl_amount
FROM (SELECT merchant_id, min(other) AS group_id FROM reach GROUP BY ALL)
LEFT JOIN (SELECT merchant_id, sum(amount) AS volume FROM transactions
           WHERE status = 'COMPLETED' AND currency = 'BRL' GROUP BY ALL) USING (merchant_id)
WINDOW whole AS (PARTITION BY group_id)
