SELECT t.*, store_name FROM stored_transactions t LEFT JOIN stores s ON t.store_id IS NOT DISTINCT FROM s.store_id
