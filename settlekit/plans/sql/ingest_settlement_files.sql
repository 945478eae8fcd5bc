-- Every data line of the inbox with its outcome; only accepted lines show their fields.
SELECT file_name, line_no, reference_date, outcome,
       CASE WHEN outcome = 'REJECTED' THEN faults END AS faults,
       CASE WHEN outcome = 'ACCEPTED' THEN COLUMNS(
           '^(transaction_id|merchant_id|amount|currency|settled_at|processor_reference|status)$') END
FROM (SELECT *, coalesce(raw.defect, CASE WHEN faults IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END)
                AS outcome
      FROM inbox_lines)
