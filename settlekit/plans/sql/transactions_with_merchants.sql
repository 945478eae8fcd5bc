-- Each transaction with its current merchant.
SELECT merchant_id, transaction_id, amount, currency, status, t.created_at, legal_name, trade_name,
       tax_document, primary_cnae
FROM transactions t LEFT JOIN merchants USING (merchant_id)
