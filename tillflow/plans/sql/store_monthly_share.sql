WITH months AS (
    SELECT store_id, sale_month, coalesce(sum(amount), 0) AS total_amount
    FROM read_headers WHERE store_id IS NOT NULL AND sale_month IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT CASE WHEN round(sum(o.total_amount), 2) <> 0 THEN 100 * m.total_amount / sum(o.total_amount) END
        FROM months o WHERE o.sale_month = m.sale_month) AS share_percent,
       (SELECT 1 + count(*) FROM months o
        WHERE o.sale_month = m.sale_month AND round(o.total_amount, 2) > round(m.total_amount, 2))::INT AS sales_rank,
       (SELECT o.total_amount FROM months o
        WHERE o.store_id = m.store_id AND o.sale_month = m.sale_month - INTERVAL 1 MONTH) AS previous_total
FROM months m
