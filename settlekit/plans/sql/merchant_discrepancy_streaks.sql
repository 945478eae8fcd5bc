-- Three or more consecutive dates with a discrepancy.
WITH bad_days AS (
    SELECT merchant_id, reference_date, count(*) FILTER (category <> 'MATCHED') AS bad,
           count(*) AS size,
           (reference_date - lag(reference_date) OVER (PARTITION BY merchant_id ORDER BY reference_date)
            IS DISTINCT FROM 1)::INT AS is_start
    FROM effective_results WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id, reference_date HAVING bad > 0
)
SELECT merchant_id, min(reference_date) AS first_date, max(reference_date) AS last_date,
       count(*)::INT AS day_count, sum(bad)::BIGINT AS discrepancies, sum(size)::BIGINT AS result_count,
       last_date = (SELECT max(reference_date) FROM effective_results) AS is_ongoing
FROM (SELECT *, sum(is_start) OVER (PARTITION BY merchant_id ORDER BY reference_date) AS streak
      FROM bad_days)
GROUP BY merchant_id, streak HAVING day_count >= 3
