SELECT transaction_id, transaction_detail_id,
       min(min(delivery_date)) OVER (PARTITION BY transaction_id) AS transaction_delivery,
       min(delivery_date) AS line_delivery, (line_delivery - transaction_delivery)::INT AS days_late
FROM feed_lines WHERE NOT broken GROUP BY transaction_id, transaction_detail_id QUALIFY days_late > 0
