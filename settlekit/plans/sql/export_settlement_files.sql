-- The text of every exported line; the latest date comes twice.
WITH exported AS (
    SELECT reference_date,
           array_to_string([
               CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                    ELSE coalesce(field, '') END
               FOR field IN [transaction_id, merchant_id, amount::VARCHAR, currency,
                             strftime(settled_at, '%Y-%m-%dT%H:%M:%SZ'), processor_reference, status]
           ], ',') AS line_text
    FROM settlements
)
SELECT 'settlement_' || reference_date || '.csv' AS export_name, line_text FROM exported
UNION ALL
SELECT 'settlement_latest.csv', line_text FROM exported WHERE reference_date = (FROM latest_day)
