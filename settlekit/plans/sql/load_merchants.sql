-- The current merchants.
SELECT merchant_id, id, legal_name, trade_name, tax_document,
       nullif(regexp_replace(tax_document, '[^0-9]', '', 'g'), '') AS tax_digits,
       primary_cnae, created_at, changed_at
FROM merchants
