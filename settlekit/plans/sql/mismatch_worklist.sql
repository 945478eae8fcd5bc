-- The ten largest mismatches of each date and currency.
SELECT reference_date, currency,
       row_number() OVER (PARTITION BY reference_date, currency
                          ORDER BY difference DESC, transaction_id, file_name, line_no)::INT AS rank_no,
       transaction_id, merchant_id, trade_name, internal_amount, processor_amount, difference,
       processor_reference, file_name, line_no
FROM ledger LEFT JOIN merchants USING (merchant_id)
WHERE category = 'MISMATCHED'
QUALIFY rank_no <= 10
