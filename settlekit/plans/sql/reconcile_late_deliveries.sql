-- The ledger before and after the delivered lines take their places.
WITH delivered AS (FROM inbox_lines WHERE faults IS NULL AND raw.defect IS NULL),
internal AS (FROM transactions),
filed AS (
    SELECT DISTINCT reference_date, transaction_id, merchant_id, amount, currency, settled_at,
                    processor_reference, status, '' AS file_name, 0 AS line_no
    FROM (SELECT * EXCLUDE (raw) FROM settlements
          ANTI JOIN delivered USING (reference_date, processor_reference)
          UNION ALL BY NAME
          SELECT * EXCLUDE (raw) FROM delivered)
),
restated AS ($ledger_of)
SELECT reference_date, currency, category,
       count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(internal_amount) FILTER (is_old), 0)::DECIMAL(28, 2) AS internal_before,
       coalesce(sum(internal_amount) FILTER (NOT is_old), 0)::DECIMAL(28, 2) AS internal_after,
       coalesce(sum(processor_amount) FILTER (is_old), 0)::DECIMAL(28, 2) AS processor_before,
       coalesce(sum(processor_amount) FILTER (NOT is_old), 0)::DECIMAL(28, 2) AS processor_after
FROM (SELECT *, true AS is_old FROM ledger UNION ALL BY NAME SELECT *, false AS is_old FROM restated)
GROUP BY ALL
