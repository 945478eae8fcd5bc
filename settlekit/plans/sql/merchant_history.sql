-- The changes that open a version, each valid until the next one or a delete.
WITH boundaries AS (
    SELECT c.*, lead(c.changed_at) OVER (PARTITION BY c.merchant_id ORDER BY c.change_no) AS valid_to
    FROM merchant_changes c
    LEFT JOIN merchant_changes p ON p.merchant_id = c.merchant_id AND p.change_no = c.change_no - 1
    WHERE p.op IS NULL OR 'D' IN (c.op, p.op)
       OR (c.legal_name, c.trade_name, c.tax_document, c.primary_cnae)
          IS DISTINCT FROM (p.legal_name, p.trade_name, p.tax_document, p.primary_cnae)
)
SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY change_no)::INT AS version_no,
       legal_name, trade_name, tax_document, primary_cnae, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM boundaries WHERE op <> 'D'
