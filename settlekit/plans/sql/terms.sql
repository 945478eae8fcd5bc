-- The shared vocabulary of the reference queries, as common table expressions in DuckDB's dialect.
-- Instants are zoneless UTC timestamps. Doubles become cents through their decimal text.
transaction_log AS (
    SELECT id, transaction_id, merchant_id, amount::VARCHAR::DECIMAL(18, 2) AS amount, currency,
           status, description, payment_method, op, batch, strpos('IUD', op) AS op_rank,
           created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at,
           (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS created_date,
           updated_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS updated_at,
           _timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS changed_at
    FROM (SELECT *, 1 AS batch FROM transactions_batch_1
          UNION ALL BY NAME
          SELECT *, 2 AS batch FROM transactions_batch_2)
),
transaction_changes AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at, op_rank, id) AS change_no,
           count(*) OVER (PARTITION BY transaction_id) AS change_count
    FROM (SELECT * FROM transaction_log
          QUALIFY row_number() OVER (PARTITION BY id, op, changed_at ORDER BY batch DESC) = 1)
),
transactions AS (
    SELECT * FROM transaction_changes WHERE change_no = change_count AND op <> 'D'
),
merchant_changes AS (
    SELECT id, merchant_id, legal_name, trade_name, tax_document, primary_cnae, op,
           created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at,
           _timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS changed_at,
           row_number() OVER (PARTITION BY merchant_id
                              ORDER BY _timestamp::TIMESTAMPTZ, strpos('IUD', op), id) AS change_no,
           count(*) OVER (PARTITION BY merchant_id) AS change_count
    FROM (SELECT DISTINCT * FROM enterprise_company)
),
merchants AS (
    SELECT * FROM merchant_changes WHERE change_no = change_count AND op <> 'D'
),
run_changes AS (
    SELECT id AS run_id, reference_date::DATE AS reference_date, file_name, status,
           total_transactions, op,
           started_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS started_at,
           completed_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS completed_at,
           _timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS changed_at,
           row_number() OVER (PARTITION BY id
                              ORDER BY _timestamp::TIMESTAMPTZ, strpos('IUD', op)) AS change_no,
           count(*) OVER (PARTITION BY id) AS change_count
    FROM (SELECT DISTINCT * FROM reconciliation_runs)
),
runs AS (
    SELECT * FROM run_changes WHERE change_no = change_count AND op <> 'D'
),
effective_runs AS (
    SELECT * FROM runs WHERE status = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) = 1
),
result_changes AS (
    SELECT id AS result_id, run_id, transaction_id, merchant_id, category, op,
           strpos('IUD', op) AS op_rank,
           internal_amount::VARCHAR::DECIMAL(18, 2) AS internal_amount,
           processor_amount::VARCHAR::DECIMAL(18, 2) AS processor_amount,
           difference::VARCHAR::DECIMAL(18, 2) AS difference,
           created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at,
           _timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS changed_at
    FROM (SELECT DISTINCT * FROM reconciliation_results)
),
results AS (
    SELECT * FROM result_changes
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY changed_at DESC, op_rank DESC) = 1
        AND op <> 'D'
),
effective_results AS (
    SELECT results.*, reference_date, file_name FROM results JOIN effective_runs USING (run_id)
),
inbox_text AS (
    SELECT file_name, line_no, body,
           regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_sound,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^",]*),')] AS fields
    FROM (SELECT file_name, line_no,
                 regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                                     ELSE line_text END, '\r$', '') AS body
          FROM settlement_inbox)
    WHERE body <> ''
),
inbox_headers AS (
    SELECT * FROM (SELECT file_name, [lower(trim(field, ' ')) FOR field IN fields] AS names
                   FROM inbox_text WHERE line_no = 1 AND is_sound)
    WHERE list_has_all(names, ['transaction_id', 'merchant_id', 'amount', 'currency', 'settled_at',
                               'processor_reference', 'status'])
),
inbox_rows AS (
    SELECT file_name, line_no,
           CASE WHEN names IS NULL THEN 'BAD_HEADER'
                WHEN NOT is_sound OR len(fields) <> len(names) THEN 'MALFORMED' END AS defect,
           fields[list_position(names, 'transaction_id')] AS transaction_id,
           fields[list_position(names, 'merchant_id')] AS merchant_id,
           fields[list_position(names, 'amount')] AS amount,
           fields[list_position(names, 'currency')] AS currency,
           fields[list_position(names, 'settled_at')] AS settled_at,
           fields[list_position(names, 'processor_reference')] AS processor_reference,
           fields[list_position(names, 'status')] AS status
    FROM inbox_text LEFT JOIN inbox_headers USING (file_name)
    WHERE line_no > 1
),
inbox_lines AS (WITH raw AS (SELECT * FROM inbox_rows) $cleaned_lines),
settlement_lines AS (WITH raw AS (SELECT * FROM settlement_rows) $cleaned_lines),
settlements AS (
    SELECT *,
           row_number() OVER (ORDER BY settled_at, reference_date, file_name, line_no) AS place
    FROM (SELECT * FROM settlement_lines WHERE faults IS NULL
          QUALIFY row_number() OVER (PARTITION BY reference_date, transaction_id, merchant_id, amount,
                                                  currency, settled_at, processor_reference, status
                                     ORDER BY file_name, line_no) = 1)
),
latest_day AS (
    SELECT max(reference_date) AS latest_date FROM settlements
),
volume_lines AS (
    SELECT *,
           CASE WHEN status = 'SETTLED' OR NOT bool_or(status = 'SETTLED')
                     OVER (PARTITION BY transaction_id ORDER BY place)
                THEN amount ELSE 0 END AS gross,
           CASE WHEN status = 'REVERSED' THEN amount ELSE 0 END AS reversed
    FROM (SELECT * FROM settlements
          QUALIFY row_number() OVER (PARTITION BY transaction_id, merchant_id, amount, currency,
                                                  settled_at, processor_reference, status
                                     ORDER BY reference_date) = 1)
),
partner_fees AS (
    SELECT DISTINCT entry_id, upper(nullif(trim(seller_code, ' '), '')) AS merchant_id,
           (abs(amount_minor::HUGEINT) * 0.01)::DECIMAL(18, 2) AS amount,
           CASE currency_number WHEN 986 THEN 'BRL' WHEN 840 THEN 'USD' ELSE 'EUR' END AS currency,
           make_timestamp(epoch_us(event_time)) AS charged_at
    FROM partner_settlements
    WHERE event_kind = 'FEE' AND abs(amount_minor::HUGEINT) < 1000000000000000000
      AND currency_number IN (986, 840, 978) AND event_time IS NOT NULL
),
partner_lines AS (
    SELECT DISTINCT entry_id,
           regexp_replace(lower(payment_uuid), '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-') AS transaction_id,
           upper(nullif(trim(seller_code, ' '), '')) AS merchant_id,
           (abs(amount_minor::HUGEINT) * 0.01)::DECIMAL(18, 2) AS amount,
           CASE currency_number WHEN 986 THEN 'BRL' WHEN 840 THEN 'USD' ELSE 'EUR' END AS currency,
           make_timestamp(epoch_us(event_time)) AS settled_at,
           make_timestamp(epoch_us(event_time))::DATE AS reference_date,
           entry_id::VARCHAR AS processor_reference,
           CASE event_kind WHEN 'PAID' THEN 'SETTLED' ELSE 'REVERSED' END AS status
    FROM partner_settlements
    WHERE regexp_full_match(payment_uuid, '[0-9a-fA-F]{32}')
      AND abs(amount_minor::HUGEINT) < 1000000000000000000
      AND currency_number IN (986, 840, 978) AND event_time IS NOT NULL
      AND event_kind IN ('PAID', 'REFUND', 'CHARGEBACK')
),
ledger AS (
    SELECT coalesce(s.reference_date, t.created_date) AS reference_date,
           coalesce(t.transaction_id, s.transaction_id) AS transaction_id,
           coalesce(t.merchant_id, s.merchant_id) AS merchant_id,
           coalesce(t.currency, s.currency) AS currency,
           CASE WHEN t.transaction_id IS NULL THEN 'UNRECONCILED_PROCESSOR'
                WHEN s.transaction_id IS NULL THEN 'UNRECONCILED_INTERNAL'
                WHEN abs(t.amount - s.amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
           t.amount AS internal_amount, s.amount AS processor_amount,
           abs(t.amount - s.amount)::DECIMAL(18, 2) AS difference,
           t.status AS internal_status, s.status AS processor_status,
           s.processor_reference, s.file_name, s.line_no, s.place, t.payment_method
    FROM transactions t FULL JOIN settlements s
      ON t.transaction_id = s.transaction_id AND s.reference_date - t.created_date BETWEEN 0 AND 7
),
daily_results AS (
    SELECT * EXCLUDE (place, payment_method) FROM ledger WHERE category <> 'UNRECONCILED_INTERNAL'
    UNION ALL BY NAME
    SELECT created_date + days::INT AS reference_date, transaction_id, merchant_id, currency,
           'UNRECONCILED_INTERNAL' AS category, amount AS internal_amount, status AS internal_status
    FROM transactions t, range(8) w(days)
    WHERE NOT EXISTS (SELECT 1 FROM settlements s
                      WHERE s.transaction_id = t.transaction_id
                        AND s.reference_date = t.created_date + days::INT)
),
candidate_pairs AS (
    SELECT s.transaction_id AS processor_id, t.transaction_id AS internal_id, t.merchant_id, t.currency,
           t.amount AS internal_amount, s.amount AS processor_amount,
           abs(t.amount - s.amount)::DECIMAL(18, 2) AS difference,
           date_diff('second', t.created_at, s.settled_at) AS lag_seconds
    FROM (SELECT * FROM transactions ANTI JOIN settlements USING (transaction_id)) t
    JOIN (SELECT * FROM settlements ANTI JOIN transactions USING (transaction_id)
          QUALIFY place = min(place) OVER (PARTITION BY transaction_id) AND status = 'SETTLED') s
      ON t.merchant_id = s.merchant_id AND t.currency = s.currency
    WHERE abs(t.amount - s.amount) <= 0.01
      AND date_diff('second', t.created_at, s.settled_at) BETWEEN 0 AND 604800
)
