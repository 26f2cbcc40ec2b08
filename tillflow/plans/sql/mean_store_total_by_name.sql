SELECT store_name, count(*) AS store_rows, avg(total_amount) AS mean_total
FROM id_totals JOIN stores USING (store_id) WHERE store_name IS NOT NULL GROUP BY store_name
