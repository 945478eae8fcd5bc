-- The settlements of both processors in one shape.
SELECT 'MAIN' AS processor, file_name AS source_name, line_no AS source_position, reference_date,
       transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status
FROM settlements
UNION ALL
SELECT 'PARTNER', 'partner_settlements', entry_id, reference_date,
       transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status
FROM partner_lines
