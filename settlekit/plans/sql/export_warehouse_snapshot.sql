-- The control totals of the three fact tables.
SELECT table_name, business_date, currency, outcome, count(*) AS row_count,
       count(DISTINCT transaction_id) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'fact_transaction' AS table_name, created_date AS business_date, currency,
           status AS outcome, transaction_id, amount
    FROM transactions
    UNION ALL
    SELECT 'fact_settlement', reference_date, currency, status, transaction_id, amount FROM settlements
    UNION ALL
    SELECT 'fact_result', reference_date, NULL, category, transaction_id, NULL FROM effective_results
)
GROUP BY ALL
