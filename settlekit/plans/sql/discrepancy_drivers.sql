-- Each segment's part in the change of the discrepancy rate on 1 May 2025.
WITH segmented AS (
    SELECT unnest(['merchant', 'currency', 'industry', 'payment_method']) AS dimension_name,
           unnest([merchant_id, currency, primary_cnae, payment_method]) AS segment,
           reference_date >= DATE '2025-05-01' AS is_recent, category <> 'MATCHED' AS is_bad
    FROM ledger LEFT JOIN merchants USING (merchant_id)
),
counts AS (
    SELECT dimension_name, segment, count(*) FILTER (NOT is_recent) AS prior_rows,
           count(*) FILTER (NOT is_recent AND is_bad) AS prior_discrepancies,
           count(*) FILTER (is_recent) AS recent_rows,
           count(*) FILTER (is_recent AND is_bad) AS recent_discrepancies
    FROM segmented GROUP BY ALL
)
SELECT *, recent_discrepancies / nullif(sum(recent_rows) OVER whole, 0)
          - prior_discrepancies / nullif(sum(prior_rows) OVER whole, 0) AS contribution
FROM counts
WINDOW whole AS (PARTITION BY dimension_name)
