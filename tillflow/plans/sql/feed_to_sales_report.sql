WITH totals AS (
    SELECT store_id, coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_amount
    FROM (FROM stored_records UNION ALL BY NAME FROM appended_records)
    WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, total_amount, store_name FROM totals LEFT JOIN stores USING (store_id) ORDER BY total_amount DESC
