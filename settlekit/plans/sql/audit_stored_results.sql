-- Each id's latest effective result against the ledger row of its last settlement.
SELECT * FROM (
    SELECT transaction_id,
           CASE WHEN s.category IS NULL THEN 'NOT_STORED' WHEN l.category IS NULL THEN 'NOT_IN_LEDGER'
                WHEN s.category <> l.category AND l.reference_date - created_date > 7 THEN 'LATE'
                WHEN s.category <> l.category THEN 'CATEGORY'
                WHEN (s.internal_amount, s.processor_amount)
                     IS DISTINCT FROM (l.internal_amount, l.processor_amount) THEN 'AMOUNT'
                WHEN s.reference_date <> l.reference_date THEN 'DATE' END AS finding,
           s.reference_date AS stored_date, s.category AS stored_category,
           s.internal_amount AS stored_internal_amount, s.processor_amount AS stored_processor_amount,
           l.reference_date AS ledger_date, l.category AS ledger_category,
           l.internal_amount AS ledger_internal_amount, l.processor_amount AS ledger_processor_amount
    FROM (FROM ledger QUALIFY row_number() OVER (PARTITION BY transaction_id
                                                 ORDER BY place DESC NULLS LAST) = 1) l
    LEFT JOIN transactions USING (transaction_id)
    FULL JOIN (FROM effective_results
               QUALIFY row_number() OVER (PARTITION BY transaction_id
                                          ORDER BY reference_date DESC, result_id DESC) = 1) s
         USING (transaction_id)
)
WHERE finding IS NOT NULL
