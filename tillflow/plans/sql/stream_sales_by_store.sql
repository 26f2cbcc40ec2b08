WITH first_rows AS (
    SELECT DISTINCT ON (transaction_id) * FROM feed_lines WHERE NOT broken
    ORDER BY delivery_date, transaction_detail_id, store_id, total_amount
), totals AS (
    SELECT store_id, count(*) AS transaction_count, coalesce(sum(total_amount), 0) AS total_amount
    FROM first_rows WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, store_name, transaction_count, total_amount FROM totals LEFT JOIN stores USING (store_id)
