-- The effective results drawn with seed 42.
SELECT result_id, reference_date, transaction_id, merchant_id, category,
       if(category = 'MATCHED', 100, 10) AS sample_weight
FROM effective_results
WHERE ('0x' || md5('42:audit:' || result_id)[:8])::BIGINT / 4294967296
      < if(category = 'MATCHED', 0.01, 0.10)
