-- Every pair of products that shares a basket, with its own and both products' numbers of baskets.
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) AS basket_count
FROM members a JOIN members b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY ALL
