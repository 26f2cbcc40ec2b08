SELECT DISTINCT transaction_id, store_id, total_amount, if(amount < low_fence, 'low', 'high') AS side,
       if(amount < low_fence, low_fence, high_fence) AS fence
FROM batch_headers JOIN store_boxes USING (store_id) ANTI JOIN stored_transactions USING (transaction_id)
WHERE amount_count >= 5 AND amount NOT BETWEEN low_fence - 0.000001 AND high_fence + 0.000001
