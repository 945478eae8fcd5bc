-- Ledger rows per merchant, month and currency.
SELECT *, sum(row_count - matched) OVER industry / sum(row_count) OVER industry AS industry_rate
FROM (
    SELECT merchant_id, date_trunc('month', reference_date)::DATE AS month_start, currency,
           trade_name, primary_cnae, count(*) AS row_count,
           count(*) FILTER (category = 'MATCHED') AS matched,
           count(*) FILTER (category = 'MISMATCHED') AS mismatched,
           count(*) FILTER (category = 'UNRECONCILED_PROCESSOR') AS unreconciled_processor,
           count(*) FILTER (category = 'UNRECONCILED_INTERNAL') AS unreconciled_internal,
           count(*) FILTER (processor_status = 'REVERSED') AS reversals,
           count(*) FILTER (category <> 'MATCHED') / count(*) AS discrepancy_rate,
           sum(CASE category WHEN 'MATCHED' THEN 0
                   ELSE coalesce(difference, internal_amount, processor_amount) END)::DECIMAL(28, 2)
               AS amount_at_stake
    FROM ledger LEFT JOIN merchants USING (merchant_id)
    GROUP BY ALL
)
WINDOW industry AS (PARTITION BY primary_cnae, month_start, currency)
