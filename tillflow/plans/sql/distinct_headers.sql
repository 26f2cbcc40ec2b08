SELECT DISTINCT ON (delivery_date, id_text, store_text, customer_text, sold_at, amount_text)
       delivery_date, transaction_id, store_id, customer_id, transaction_date, total_amount
FROM feed_lines WHERE NOT broken
