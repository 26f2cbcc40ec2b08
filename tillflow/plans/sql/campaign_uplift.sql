WITH sales AS (
    SELECT campaign_id, product_id, quantity, sale_day
    FROM stored_details JOIN read_headers USING (transaction_id)
    WHERE sale_day IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
), runs AS (
    SELECT campaign_id, min(sale_day) AS first_day, max(sale_day) AS last_day, list(DISTINCT product_id) AS products
    FROM sales WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), compared AS (
    SELECT r.campaign_id, product_id, list_contains(any_value(products), product_id) AS featured,
           sum(quantity) FILTER (sale_day < first_day) AS earlier,
           sum(quantity) FILTER (sale_day >= first_day) AS during
    FROM runs r JOIN sales ON sale_day BETWEEN first_day - (last_day - first_day + 1)::INT AND last_day
    GROUP BY r.campaign_id, product_id
    HAVING earlier > 0 AND during > 0
)
SELECT campaign_id, count(*) FILTER (featured) AS product_count,
       coalesce(sum(earlier) FILTER (featured), 0)::BIGINT AS units_before,
       coalesce(sum(during) FILTER (featured), 0)::BIGINT AS units_during,
       units_before * (sum(during) FILTER (NOT featured) / sum(earlier) FILTER (NOT featured)) AS expected_units,
       units_during / nullif(expected_units, 0) AS uplift_ratio
FROM runs LEFT JOIN compared USING (campaign_id) GROUP BY campaign_id
