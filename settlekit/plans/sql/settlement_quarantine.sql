-- The faulty lines with their raw values.
SELECT file_name, line_no, reference_date, faults, raw.transaction_id, raw.merchant_id, raw.amount,
       raw.currency, raw.settled_at, raw.processor_reference, raw.status
FROM settlement_lines WHERE faults IS NOT NULL
