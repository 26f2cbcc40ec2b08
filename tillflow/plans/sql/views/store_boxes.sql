-- The box plot of each store's amounts.
SELECT store_id, count(amount) AS amount_count, quantile_cont(amount, 0.5) AS store_median,
       quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM read_headers WHERE store_id IS NOT NULL GROUP BY store_id
