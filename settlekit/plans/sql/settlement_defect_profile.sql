-- Formatting defects of the raw lines per reference date.
SELECT reference_date, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (zoneless) AS missing_z, count(*) FILTER (comma) AS comma_amount,
       count(*) FILTER (cased) AS merchant_case,
       count(*) FILTER (zoneless OR comma OR cased) AS any_defect,
       any_defect / line_count AS defect_share
FROM (SELECT *, raw.settled_at NOT LIKE '%Z' AS zoneless, raw.amount LIKE '%,%' AS comma,
             raw.merchant_id <> upper(raw.merchant_id) AS cased
      FROM settlement_lines)
GROUP BY reference_date
