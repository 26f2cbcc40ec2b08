-- The distinct products of each transaction.
SELECT DISTINCT transaction_id, product_id FROM stored_details
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
