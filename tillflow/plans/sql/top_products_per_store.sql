WITH sales AS (
    SELECT store_id, product_id, coalesce(sum(line_price), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(DISTINCT transaction_id) AS transaction_count
    FROM read_details JOIN stored_transactions USING (transaction_id)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY round(revenue, 2) DESC, product_id))::INT AS product_rank,
       product_id, revenue, units, transaction_count
FROM sales QUALIFY product_rank <= 10
