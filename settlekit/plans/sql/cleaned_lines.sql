-- Cleans the settlement lines of a relation named raw and lists their faults.
SELECT *,
       nullif(concat_ws(',',
           CASE WHEN reference_date IS NULL THEN 'file_name' END,
           CASE WHEN regexp_full_match(transaction_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                     IS NOT TRUE THEN 'transaction_id' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN regexp_full_match(currency, '[A-Z]{3}') IS NOT TRUE THEN 'currency' END,
           CASE WHEN settled_at IS NULL THEN 'settled_at' END,
           CASE WHEN (status IN ('SETTLED', 'REVERSED')) IS NOT TRUE THEN 'status' END), '') AS faults
FROM (
    SELECT raw, file_name, line_no,
           try_cast(regexp_extract(file_name, 'settlement_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) AS reference_date,
           lower(nullif(trim(transaction_id, ' '), '')) AS transaction_id,
           upper(nullif(trim(merchant_id, ' '), '')) AS merchant_id,
           CASE WHEN regexp_full_match(trim(amount, ' '), '-?\d{1,16}([.,]\d{1,2})?')
                THEN replace(amount, ',', '.')::DECIMAL(18, 2) END AS amount,
           upper(nullif(trim(currency, ' '), '')) AS currency,
           CASE WHEN regexp_full_match(trim(settled_at, ' '), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                THEN try_strptime(trim(settled_at, ' ')[:19], '%Y-%m-%dT%H:%M:%S')
                     - coalesce(try_cast(ltrim(trim(settled_at, ' ')[20:], '+') || ':00' AS INTERVAL),
                                INTERVAL 0 SECOND)
           END AS settled_at,
           nullif(trim(processor_reference, ' '), '') AS processor_reference,
           upper(nullif(trim(status, ' '), '')) AS status
    FROM raw
)
