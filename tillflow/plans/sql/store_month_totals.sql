SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, sale_month) + 1] AS total_level,
       store_id, sale_month, count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS mean_amount, count(DISTINCT customer_id) AS customer_count
FROM read_headers WHERE store_id IS NOT NULL AND sale_month IS NOT NULL
GROUP BY CUBE (store_id, sale_month) HAVING count(*) > 0
