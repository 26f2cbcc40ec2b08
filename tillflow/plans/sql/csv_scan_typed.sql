SELECT * RENAME (transaction_id_1 AS transaction_id) FROM staged_details
