-- Sales per known store.
SELECT store_id, count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_amount
FROM read_headers WHERE store_id IS NOT NULL GROUP BY store_id
