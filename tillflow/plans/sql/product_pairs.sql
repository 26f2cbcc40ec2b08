SELECT product_a, product_b, basket_count, basket_count / baskets_a AS confidence_a,
       basket_count / baskets_b AS confidence_b,
       basket_count * (SELECT count(DISTINCT transaction_id) FROM basket_products) / (baskets_a * baskets_b) AS lift
FROM pair_counts WHERE basket_count >= 3
