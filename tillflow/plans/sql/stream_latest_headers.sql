SELECT transaction_id, store_id, customer_id, transaction_date, total_amount,
       min(delivery_date) OVER (PARTITION BY transaction_id) AS first_delivery, delivery_date AS last_delivery
FROM feed_lines WHERE NOT broken
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY delivery_date DESC, transaction_detail_id, store_id, customer_id, sold_at, total_amount) = 1
