-- The digest of each bucket of ids, and the digest of those digests.
WITH buckets AS (
    SELECT source_name, transaction_id[:3] AS bucket_name, count(*) AS row_count,
           md5(string_agg(transaction_id, '|' ORDER BY transaction_id)) AS digest
    FROM (SELECT 'transactions_batch_1' AS source_name, transaction_id FROM transactions_batch_1
          UNION ALL SELECT 'transactions_batch_2', transaction_id FROM transactions_batch_2
          UNION ALL SELECT 'reconciliation_results', transaction_id FROM reconciliation_results)
    GROUP BY ALL
)
SELECT * FROM buckets
UNION ALL
SELECT source_name, 'TOTAL', sum(row_count)::BIGINT, md5(string_agg(digest, '|' ORDER BY bucket_name))
FROM buckets GROUP BY source_name
