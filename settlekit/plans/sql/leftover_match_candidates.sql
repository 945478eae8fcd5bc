-- Every candidate pair, ranked within its settlement.
SELECT *,
       row_number() OVER (PARTITION BY processor_id
                          ORDER BY difference, lag_seconds, internal_id) AS rank_no,
       count(*) OVER (PARTITION BY processor_id) = 1
           AND count(*) OVER (PARTITION BY internal_id) = 1 AS is_unambiguous
FROM candidate_pairs
