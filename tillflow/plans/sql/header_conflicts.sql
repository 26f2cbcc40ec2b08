SELECT delivery_date, transaction_id,
       count(DISTINCT (id_text, store_text, customer_text, sold_at, amount_text)) AS versions, count(*) AS feed_rows,
       concat_ws(',', if(count(DISTINCT [id_text]) > 1, 'transaction_id', NULL),
                      if(count(DISTINCT [store_text]) > 1, 'store_id', NULL),
                      if(count(DISTINCT [customer_text]) > 1, 'customer_id', NULL),
                      if(count(DISTINCT [sold_at]) > 1, 'transaction_date', NULL),
                      if(count(DISTINCT [amount_text]) > 1, 'total_amount', NULL)) AS differing_columns,
       transaction_id IN (SELECT transaction_id FROM stored_transactions) AS already_stored
FROM feed_lines WHERE transaction_id IS NOT NULL
GROUP BY delivery_date, transaction_id HAVING versions > 1
