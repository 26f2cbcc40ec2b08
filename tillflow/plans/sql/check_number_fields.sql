SELECT delivery_date, raw_id AS transaction_id, raw_key AS transaction_detail_id, column_name, raw_value,
       if(bad_number, 'unreadable', 'missing_key') AS problem
FROM feed_cells
WHERE bad_number
   OR written IS NULL AND column_name IN ('transaction_id', 'transaction_id_1', 'transaction_detail_id')
