-- Transactions with several distinct inserts.
SELECT transaction_id, count(*) AS insert_count,
       arg_min(id, change_no) AS first_id, min(changed_at) AS first_inserted_at,
       arg_max(id, change_no) AS last_id, max(changed_at) AS last_inserted_at,
       count(DISTINCT amount) > 1 AS amounts_differ,
       transaction_id IN (SELECT transaction_id FROM transaction_log WHERE op = 'D') AS has_delete
FROM transaction_changes WHERE op = 'I'
GROUP BY transaction_id HAVING insert_count > 1
