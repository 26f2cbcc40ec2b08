WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM pair_counts WHERE basket_count >= 3 AND basket_count * 20 >= greatest(baskets_a, baskets_b)
), reached(origin, product_id) AS (
    SELECT product_id, product_id FROM basket_products
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (product_id)
)
SELECT product_id, min(origin) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached GROUP BY product_id
