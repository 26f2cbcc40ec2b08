SELECT transaction_id, store_id, total_amount, if(amount < low_fence, 'low', 'high') AS side,
       if(amount < low_fence, low_fence, high_fence) AS fence
FROM read_headers JOIN chain_box ON amount NOT BETWEEN low_fence - 0.000001 AND high_fence + 0.000001
