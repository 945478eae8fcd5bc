-- Best pairs first: each pass accepts the pairs that are the best left for both their members,
-- and hands on the pairs that share a member with none of those.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY difference, lag_seconds, internal_id, processor_id) AS merit
    FROM candidate_pairs
),
passes AS (
    SELECT 1 AS pass, internal_id, processor_id, merit FROM ranked
    UNION ALL
    SELECT pass + 1, internal_id, processor_id, merit
    FROM (SELECT *, merit = min(merit) OVER (PARTITION BY internal_id)
                    AND merit = min(merit) OVER (PARTITION BY processor_id) AS is_accepted
          FROM passes)
    QUALIFY NOT bool_or(is_accepted) OVER (PARTITION BY internal_id)
        AND NOT bool_or(is_accepted) OVER (PARTITION BY processor_id)
)
SELECT internal_id, processor_id, merchant_id, currency, internal_amount, processor_amount,
       difference, lag_seconds
FROM ranked
WHERE merit IN (SELECT merit FROM passes
                QUALIFY merit = min(merit) OVER (PARTITION BY pass, internal_id)
                    AND merit = min(merit) OVER (PARTITION BY pass, processor_id))
