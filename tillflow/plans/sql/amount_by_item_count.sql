SELECT item_count, count(*) AS transaction_count, avg(amount) AS mean_amount, median(amount) AS median_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM sized_headers WHERE amount IS NOT NULL GROUP BY item_count
