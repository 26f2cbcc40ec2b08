SELECT transaction_id, item_count, total_amount FROM sized_headers
