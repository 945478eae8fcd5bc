-- Each transaction at the close of its month against its present state.
WITH months AS (
    SELECT transaction_id, date_trunc('month', arg_min(created_date, change_no))::DATE AS month_start,
           max(changed_at) AS last_changed_at
    FROM transaction_changes GROUP BY ALL
),
closed AS (
    SELECT * FROM transaction_changes JOIN months USING (transaction_id)
    WHERE changed_at < month_start + INTERVAL 1 MONTH
    QUALIFY change_no = max(change_no) OVER (PARTITION BY transaction_id) AND op <> 'D'
)
SELECT transaction_id, m.month_start,
       CASE WHEN c.op IS NULL THEN 'ADDED' WHEN p.op IS NULL THEN 'REMOVED' ELSE 'ALTERED' END AS change_kind,
       c.amount AS closed_amount, c.currency AS closed_currency, c.status AS closed_status,
       p.amount AS present_amount, p.currency AS present_currency, p.status AS present_status,
       m.last_changed_at
FROM months m LEFT JOIN closed c USING (transaction_id) LEFT JOIN transactions p USING (transaction_id)
WHERE (c.amount, c.currency, c.status) IS DISTINCT FROM (p.amount, p.currency, p.status)
