-- Effective results with their transaction, last settlement and merchant.
SELECT result_id, run_id, r.reference_date, r.file_name, r.transaction_id, r.merchant_id, category,
       internal_amount, processor_amount, difference, coalesce(t.currency, s.currency) AS currency,
       t.status AS internal_status, payment_method, s.status AS processor_status, settled_at,
       trade_name, tax_document, primary_cnae
FROM effective_results r
LEFT JOIN transactions t ON t.transaction_id = r.transaction_id
LEFT JOIN (FROM settlements QUALIFY place = max(place) OVER (PARTITION BY transaction_id)) s
       ON s.transaction_id = r.transaction_id
LEFT JOIN merchants m ON m.merchant_id = r.merchant_id
