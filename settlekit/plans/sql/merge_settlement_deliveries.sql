-- The latest line of each processor reference, a delivered one beating a stored one.
WITH contenders AS (
    SELECT *, (transaction_id, merchant_id, amount, currency, settled_at, status) AS content
    FROM (SELECT * EXCLUDE (raw), false AS is_delivered FROM settlements
          UNION ALL BY NAME
          SELECT * EXCLUDE (raw), true AS is_delivered FROM inbox_lines
          WHERE raw.defect IS NULL AND faults IS NULL)
    WHERE processor_reference IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY processor_reference, is_delivered
                               ORDER BY reference_date DESC, file_name DESC, line_no DESC) = 1
)
SELECT processor_reference,
       CASE WHEN NOT is_delivered THEN 'KEPT' WHEN row_number() OVER turn = 1 THEN 'INSERTED'
            WHEN content IS NOT DISTINCT FROM lag(content) OVER turn THEN 'RESENT'
            ELSE 'UPDATED' END AS action,
       transaction_id, merchant_id, amount, currency, settled_at, status, reference_date, file_name
FROM contenders
WINDOW turn AS (PARTITION BY processor_reference ORDER BY is_delivered)
QUALIFY lead(is_delivered) OVER turn IS NULL
