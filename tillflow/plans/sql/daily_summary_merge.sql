WITH added AS (
    FROM (SELECT DISTINCT * EXCLUDE (total_amount) FROM batch_headers)
    ANTI JOIN stored_transactions USING (transaction_id)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
), headers AS (
    SELECT store_id, sale_day, amount, false AS is_new FROM read_headers
    UNION ALL
    SELECT store_id, stored_at::DATE, amount, true FROM added JOIN date_readings ON transaction_date = date_text
)
SELECT store_id, sale_day, count(*) AS transaction_count, count(*) FILTER (is_new) AS added_count,
       coalesce(sum(amount), 0) AS total_amount
FROM headers WHERE store_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL
