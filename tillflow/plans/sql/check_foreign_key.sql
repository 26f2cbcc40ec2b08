SELECT transaction_detail_id, transaction_id, product_id, total_price,
       if(transaction_id IS NULL, 'null_key', 'no_header') AS problem
FROM stored_details ANTI JOIN stored_transactions USING (transaction_id)
