-- The staged headers that aren't stored, and their staged details.
WITH new_headers AS (FROM staged_transactions ANTI JOIN stored_transactions USING (transaction_id))
SELECT 'header' AS record_type, transaction_id AS record_id, * FROM new_headers
UNION ALL BY NAME
SELECT 'detail' AS record_type, * RENAME (transaction_detail_id AS record_id, transaction_id_1 AS transaction_id)
FROM staged_details WHERE transaction_id_1 IN (SELECT transaction_id FROM new_headers)
