-- Each calendar date's rate, and those of its trailing week and the week before.
WITH calendar AS (
    SELECT unnest(generate_series(min(reference_date), max(reference_date), INTERVAL 1 DAY))::DATE AS day
    FROM effective_results
),
aged AS (
    SELECT day, day - reference_date AS age, (category <> 'MATCHED')::INT AS is_bad
    FROM calendar LEFT JOIN effective_results ON day - reference_date BETWEEN 0 AND 13
)
SELECT day AS reference_date,
       sum(is_bad) FILTER (age = 0) / count(*) FILTER (age = 0) AS daily_rate,
       sum(is_bad) FILTER (age < 7) / count(*) FILTER (age < 7) AS trailing_rate,
       sum(is_bad) FILTER (age >= 7) / count(*) FILTER (age >= 7) AS prior_rate,
       trailing_rate - prior_rate AS rate_change, trailing_rate > prior_rate AS is_rising
FROM aged
GROUP BY day
