WITH RECURSIVE passes(store_id, round_count, kept, amount_count) AS (
    SELECT store_id, 0, list(amount), count(*)
    FROM read_headers WHERE store_id IS NOT NULL AND amount IS NOT NULL GROUP BY store_id
    UNION ALL
    SELECT store_id, round_count + 1,
           [x FOR x IN kept IF x BETWEEN q1 - 1.5 * (q3 - q1) - 0.000001 AND q3 + 1.5 * (q3 - q1) + 0.000001] AS fewer,
           amount_count
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                    list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM passes)
    WHERE len(fewer) < len(kept)
)
SELECT store_id, round_count, len(kept) AS kept_count, amount_count - len(kept) AS removed_count,
       list_min(kept) AS min_amount, list_max(kept) AS max_amount, list_avg(kept) AS mean_amount
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY store_id)
