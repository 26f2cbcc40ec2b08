WITH daily AS (
    SELECT product_id, sale_day, unit_price
    FROM read_details JOIN read_headers USING (transaction_id)
    WHERE campaign_id IS NULL AND product_id IS NOT NULL AND unit_price IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY product_id, sale_day, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_day ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_day)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY sale_day) AS run_no
    FROM daily
)
SELECT product_id, min(sale_day) AS first_day, max(sale_day) AS last_day, unit_price, count(*)::INT AS day_count
FROM runs GROUP BY product_id, unit_price, run_no
