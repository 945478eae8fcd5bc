-- Each transaction with the last register change at or before its creation.
SELECT transaction_id, t.merchant_id, t.created_at,
       CASE WHEN t.merchant_id IS NULL THEN 'NO_MERCHANT'
            WHEN t.merchant_id NOT IN (SELECT merchant_id FROM merchant_changes) THEN 'UNKNOWN'
            WHEN m.op IS NULL THEN 'NOT_YET_REGISTERED' WHEN m.op = 'D' THEN 'DEREGISTERED'
            ELSE 'REGISTERED' END AS standing,
       if(m.op <> 'D', m.legal_name, NULL) AS legal_name,
       if(m.op <> 'D', m.tax_document, NULL) AS tax_document,
       if(m.op <> 'D', m.primary_cnae, NULL) AS primary_cnae,
       if(m.op <> 'D', m.changed_at, NULL) AS registered_as_of
FROM transactions t
LEFT JOIN merchant_changes m ON m.merchant_id = t.merchant_id AND m.changed_at <= t.created_at
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY m.change_no DESC) = 1
