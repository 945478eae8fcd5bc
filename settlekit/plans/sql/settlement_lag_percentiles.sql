-- Positions in each merchant's sorted lags.
SELECT merchant_id, len(lags) AS settled_count,
       lags[(50 * len(lags) + 99) // 100] AS p50_seconds,
       lags[(90 * len(lags) + 99) // 100] AS p90_seconds,
       lags[(99 * len(lags) + 99) // 100] AS p99_seconds,
       lags[-1] AS max_seconds, in_time / len(lags) AS share_within_48h
FROM (
    SELECT merchant_id, list(wait ORDER BY wait) AS lags, count(*) FILTER (wait <= 172800) AS in_time
    FROM (SELECT transaction_id, t.merchant_id, min(date_diff('second', created_at, settled_at)) AS wait
          FROM transactions t JOIN settlements s USING (transaction_id)
          WHERE s.status = 'SETTLED' GROUP BY ALL)
    GROUP BY ALL
)
