-- The ledger's category counts, worked out separately for each of twenty rules.
WITH links AS (
    SELECT transaction_id, reference_date - created_date AS days, abs(t.amount - s.amount) AS gap
    FROM transactions t JOIN settlements s USING (transaction_id)
),
rules AS (
    FROM (VALUES ('1', 1), ('3', 3), ('7', 7), ('15', 15), ('NONE', NULL)) w(window_name, width),
         (VALUES (0.00), (0.01), (0.05), (1.00)) t(tolerance)
),
counts AS (
    SELECT window_name, tolerance::DECIMAL(18, 2) AS tolerance_amount,
           count(*) FILTER (gap <= tolerance) AS matched,
           count(*) FILTER (gap > tolerance) AS mismatched,
           (SELECT count(*) FROM settlements) - count(gap) AS unreconciled_processor,
           (SELECT count(*) FROM transactions) - count(DISTINCT transaction_id) AS unreconciled_internal
    FROM rules LEFT JOIN links ON width IS NULL OR days BETWEEN 0 AND width
    GROUP BY window_name, tolerance
)
SELECT *, 1 - matched / nullif(matched + mismatched + unreconciled_processor + unreconciled_internal, 0)
          AS discrepancy_rate
FROM counts
