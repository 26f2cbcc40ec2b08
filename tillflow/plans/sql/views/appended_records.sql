-- The headers and details that the daily load appends, with the delivery that adds each.
WITH new_lines AS (
    SELECT * FROM feed_lines SEMI JOIN accepted_deliveries USING (delivery_date)
    WHERE transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
    QUALIFY delivery_date = min(delivery_date) OVER (PARTITION BY transaction_id)
)
SELECT DISTINCT delivery_date, 'header' AS record_type, transaction_id AS record_id,
       transaction_id, store_id, customer_id, transaction_date, total_amount
FROM new_lines
UNION ALL BY NAME
SELECT delivery_date, 'detail' AS record_type, transaction_detail_id AS record_id,
       transaction_id, product_id, campaign_id, quantity, total_price, price_at_purchase
FROM new_lines ANTI JOIN stored_details USING (transaction_detail_id)
