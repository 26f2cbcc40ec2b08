SELECT delivery_date, transaction_id, store_id, customer_id, total_amount, sold_at, transaction_detail_id, product_id,
       campaign_id, quantity, total_price, price_at_purchase,
       CASE WHEN mismatch THEN 'id_mismatch' WHEN broken THEN 'bad_value' END AS fault
FROM feed_lines
