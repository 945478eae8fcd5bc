-- The raw lines with a formatting defect.
SELECT *, (settled_at NOT LIKE '%Z') IS TRUE AS missing_z, (amount LIKE '%,%') IS TRUE AS comma_amount,
       (merchant_id <> upper(merchant_id)) IS TRUE AS merchant_case
FROM settlement_rows
WHERE missing_z OR comma_amount OR merchant_case
