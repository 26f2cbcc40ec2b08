-- Both stored tables as one.
SELECT 'header' AS record_type, transaction_id AS record_id, * FROM stored_transactions
UNION ALL BY NAME
SELECT 'detail' AS record_type, * RENAME (transaction_detail_id AS record_id) FROM stored_details
