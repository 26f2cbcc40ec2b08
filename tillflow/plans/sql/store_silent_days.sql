WITH store_days AS (
    SELECT DISTINCT store_id, sale_day FROM read_headers WHERE store_id IS NOT NULL AND sale_day IS NOT NULL
), gaps AS (
    SELECT store_id, sale_day + 1 AS first_day,
           lead(sale_day) OVER (PARTITION BY store_id ORDER BY sale_day) - 1 AS last_day
    FROM store_days QUALIFY first_day <= last_day
)
SELECT *, (last_day - first_day + 1)::INT AS day_count,
       (SELECT count(DISTINCT sale_day) FROM store_days WHERE sale_day BETWEEN first_day AND last_day)::INT
           AS chain_active_days
FROM gaps
