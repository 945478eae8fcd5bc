-- What became of each reported discrepancy.
SELECT *, sum(raised - cleared) OVER (PARTITION BY category ORDER BY reference_date)::BIGINT AS backlog
FROM (
    SELECT reference_date, category, count(*) AS raised,
           count(*) FILTER (NOT is_current) AS no_transaction,
           count(*) FILTER (is_current AND gap IS NULL) AS no_settlement,
           count(*) FILTER (gap <= 0.01) AS cleared,
           count(*) FILTER (gap > 0.01) AS amount_differs
    FROM (SELECT result_id, r.reference_date, category, t.id IS NOT NULL AS is_current,
                 min(abs(t.amount - s.amount)) AS gap
          FROM effective_results r
          LEFT JOIN transactions t ON t.transaction_id = r.transaction_id
          LEFT JOIN settlements s ON s.transaction_id = r.transaction_id
          WHERE category <> 'MATCHED'
          GROUP BY ALL)
    GROUP BY ALL
)
