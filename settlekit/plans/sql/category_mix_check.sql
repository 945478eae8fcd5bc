-- The share of each category against its bounds.
SELECT category, count(result_id) AS result_count,
       count(result_id) / nullif(sum(count(result_id)) OVER (), 0) AS share,
       low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound,
       (share BETWEEN lower_bound AND upper_bound) IS TRUE AS within_bounds
FROM effective_results
FULL JOIN (VALUES ('MATCHED', 0.78, 0.92), ('MISMATCHED', 0.01, 0.10),
                  ('UNRECONCILED_PROCESSOR', 0.01, 0.10), ('UNRECONCILED_INTERNAL', 0.01, 0.10)
          ) bounds(category, low, high) USING (category)
GROUP BY category, low, high
