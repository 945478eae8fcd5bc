-- The size of each source and the dates of its rows.
WITH dated AS (
    SELECT 'transactions_batch_' || batch AS source_name, changed_at::DATE AS day,
           NULL::VARCHAR AS file_name
    FROM transaction_log
    UNION ALL SELECT 'settlement_rows', reference_date, file_name FROM settlement_lines
    UNION ALL SELECT 'settlement_inbox',
                     try_cast(regexp_extract(file_name, 'settlement_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE),
                     file_name
              FROM settlement_inbox
    UNION ALL SELECT 'partner_settlements', make_timestamp(epoch_us(event_time))::DATE, NULL
              FROM partner_settlements
    UNION ALL SELECT name, (_timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE, NULL
              FROM (SELECT 'reconciliation_runs' AS name, _timestamp FROM reconciliation_runs
                    UNION ALL SELECT 'reconciliation_results', _timestamp FROM reconciliation_results
                    UNION ALL SELECT 'enterprise_company', _timestamp FROM enterprise_company)
)
SELECT name AS source_name, count(dated.source_name) AS row_count,
       CASE WHEN name LIKE 'settlement%' THEN count(DISTINCT file_name) END AS file_count,
       min(day) AS first_date, max(day) AS last_date,
       (max(day) - min(day) + 1 - count(DISTINCT day))::INT AS silent_days,
       (max(max(day)) OVER () - max(day))::INT AS days_behind
FROM unnest(['transactions_batch_1', 'transactions_batch_2', 'settlement_rows', 'settlement_inbox',
             'partner_settlements', 'reconciliation_runs', 'reconciliation_results',
             'enterprise_company']) sources(name)
LEFT JOIN dated ON dated.source_name = name
GROUP BY name
