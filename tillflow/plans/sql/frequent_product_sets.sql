WITH RECURSIVE basket_total AS (SELECT count(DISTINCT transaction_id) FROM basket_products),
held(transaction_id, products) AS (
    SELECT transaction_id, [product_id] FROM basket_products
    UNION ALL
    SELECT transaction_id, list_append(products, product_id) AS longer
    FROM held JOIN basket_products USING (transaction_id)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM basket_total) / 1000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS basket_count,
       count(*) / (FROM basket_total) AS support
FROM held WHERE len(products) > 1 GROUP BY products
