-- From the internal total to the processor's total, per month and currency.
WITH roles AS (
    SELECT *, CASE WHEN difference IS NULL THEN category
                   WHEN place = min(place) FILTER (difference IS NOT NULL)
                                OVER (PARTITION BY transaction_id) THEN category
                   ELSE 'FURTHER' END AS part
    FROM ledger
)
SELECT date_trunc('month', reference_date)::DATE AS month_start, currency,
       sum(if(part <> 'FURTHER', coalesce(internal_amount, 0), 0))::DECIMAL(28, 2) AS internal_total,
       sum(if(part = 'UNRECONCILED_INTERNAL', internal_amount, 0))::DECIMAL(28, 2) AS internal_only,
       sum(if(part = 'MATCHED', processor_amount - internal_amount, 0))::DECIMAL(28, 2) AS rounding_effect,
       sum(if(part = 'MISMATCHED', processor_amount - internal_amount, 0))::DECIMAL(28, 2)
           AS mismatch_effect,
       sum(if(part = 'FURTHER', processor_amount, 0))::DECIMAL(28, 2) AS further_lines,
       sum(if(part = 'UNRECONCILED_PROCESSOR', processor_amount, 0))::DECIMAL(28, 2) AS processor_only,
       sum(coalesce(processor_amount, 0))::DECIMAL(28, 2) AS processor_total
FROM roles
GROUP BY ALL
