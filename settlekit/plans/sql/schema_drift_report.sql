-- The columns of both extracts with their counts of values.
WITH filled AS (
    SELECT 1 AS batch, * FROM (SELECT count(COLUMNS(*)) FROM transactions_batch_1)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 2, * FROM (SELECT count(COLUMNS(*)) FROM transactions_batch_2)
        UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
),
drifts AS (
    SELECT column_name, unnest([1, 2]) AS batch,
           CASE WHEN a.column_type IS NULL THEN 'ADDED' WHEN b.column_type IS NULL THEN 'DROPPED'
                WHEN a.column_type <> b.column_type THEN 'RETYPED' ELSE 'SAME' END AS drift
    FROM (DESCRIBE transactions_batch_1) a FULL JOIN (DESCRIBE transactions_batch_2) b USING (column_name)
)
SELECT batch, column_name, filled.filled IS NOT NULL AS is_present,
       (SELECT count(*) FROM transaction_log l WHERE l.batch = drifts.batch) AS row_count,
       coalesce(filled.filled, 0) AS non_null_count, drift
FROM drifts LEFT JOIN filled USING (batch, column_name)
