SELECT store_id, total_amount, store_name FROM id_totals LEFT JOIN stores USING (store_id) ORDER BY total_amount DESC
