SELECT transaction_id, store_id, total_amount, if(amount < low_fence, 'low', 'high') AS side,
       if(amount < low_fence, low_fence, high_fence) AS fence, store_median
FROM read_headers JOIN store_boxes USING (store_id)
WHERE amount NOT BETWEEN low_fence - 0.000001 AND high_fence + 0.000001
