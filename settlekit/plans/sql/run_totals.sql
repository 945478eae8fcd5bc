-- Files and lines per reference date.
SELECT reference_date, count(DISTINCT file_name) AS file_count, count(*) AS line_count
FROM settlement_lines WHERE reference_date IS NOT NULL GROUP BY ALL
