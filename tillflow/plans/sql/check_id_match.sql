SELECT a.delivery_date, a.raw_value AS transaction_id, b.raw_value AS transaction_id_1,
       a.raw_key AS transaction_detail_id,
       if(a.written IS NULL OR b.written IS NULL, 'missing', 'different') AS problem
FROM feed_cells a JOIN feed_cells b USING (row_no)
WHERE a.column_name = 'transaction_id' AND b.column_name = 'transaction_id_1' AND (a.written = b.written) IS NOT TRUE
