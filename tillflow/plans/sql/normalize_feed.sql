WITH sound AS (FROM feed_lines QUALIFY NOT bool_or(broken) OVER (PARTITION BY delivery_date))
SELECT DISTINCT ON (delivery_date, id_text, store_text, customer_text, sold_at, amount_text)
       delivery_date, 'header' AS record_type, transaction_id AS record_id,
       transaction_id, store_id, customer_id, transaction_date, total_amount
FROM sound
UNION ALL BY NAME
SELECT delivery_date, 'detail' AS record_type, transaction_detail_id AS record_id,
       transaction_id, product_id, campaign_id, quantity, total_price, price_at_purchase
FROM sound
