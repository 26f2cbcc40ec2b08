WITH normal_prices AS (
    SELECT product_id, avg(unit_price) AS normal_price FROM read_details WHERE campaign_id IS NULL GROUP BY ALL
)
SELECT campaign_id, count(*) AS line_count, count(DISTINCT transaction_id) AS transaction_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_price), 0) AS revenue,
       coalesce(sum(quantity * (normal_price - unit_price)), 0) AS discount_total,
       min(sale_day) AS first_day, max(sale_day) AS last_day
FROM read_details LEFT JOIN normal_prices USING (product_id) LEFT JOIN read_headers USING (transaction_id)
WHERE campaign_id IS NOT NULL GROUP BY campaign_id
