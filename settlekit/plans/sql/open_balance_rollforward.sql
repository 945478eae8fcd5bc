-- The completed transactions that are open on each date, counted afresh for every date.
WITH items AS (
    SELECT t.currency, t.amount, created_date AS opens,
           CASE WHEN count(place) > 0 THEN greatest(min(reference_date), created_date) END AS clears
    FROM transactions t LEFT JOIN settlements USING (transaction_id)
    WHERE t.status = 'COMPLETED' GROUP BY transaction_id, t.currency, t.amount, created_date
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(clears, opens)), INTERVAL 1 DAY))::DATE AS day
    FROM items
)
SELECT currency, day AS business_date,
       sum(if(opens < day AND (clears < day) IS NOT TRUE, amount, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(opens = day, amount, 0))::DECIMAL(28, 2) AS opened_amount,
       sum(if(clears = day, amount, 0))::DECIMAL(28, 2) AS cleared_amount,
       sum(if(opens <= day AND (clears <= day) IS NOT TRUE, amount, 0))::DECIMAL(28, 2) AS closing_balance,
       count(*) FILTER (opens <= day AND (clears <= day) IS NOT TRUE) AS open_count
FROM items, calendar
GROUP BY ALL
