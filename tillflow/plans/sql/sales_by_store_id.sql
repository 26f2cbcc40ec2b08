FROM id_totals ORDER BY store_id
