-- The headers that have details, with their number of items.
SELECT transaction_id, store_id, total_amount, amount, item_count
FROM read_headers
JOIN (SELECT transaction_id, coalesce(sum(quantity), 0)::BIGINT AS item_count FROM stored_details GROUP BY ALL)
USING (transaction_id)
