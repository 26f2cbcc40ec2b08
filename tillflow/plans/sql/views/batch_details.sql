-- The staged details under the stored table's names, with their finite prices.
SELECT * RENAME (transaction_id_1 AS transaction_id),
       CASE WHEN isfinite(total_price) THEN total_price END AS line_price,
       CASE WHEN isfinite(price_at_purchase) THEN price_at_purchase END AS unit_price
FROM staged_details
