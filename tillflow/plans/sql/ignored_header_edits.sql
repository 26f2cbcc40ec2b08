SELECT transaction_id,
       concat_ws(',', if(b.store_id IS DISTINCT FROM s.store_id, 'store_id', NULL),
                      if(b.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
                      if(left(stored_at::VARCHAR, 19) IS DISTINCT FROM left(sold_at::VARCHAR, 19),
                         'transaction_date', NULL),
                      if(b.amount IS DISTINCT FROM s.amount, 'total_amount', NULL)) AS changed_columns,
       s.total_amount AS stored_amount, b.total_amount AS staged_amount
FROM (SELECT DISTINCT ON (transaction_id, store_id, customer_id, transaction_date, amount) * FROM batch_headers) b
JOIN read_headers s USING (transaction_id)
LEFT JOIN date_readings ON b.transaction_date = date_text
WHERE changed_columns <> ''
