WITH deliveries AS (
    SELECT delivery_date, lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
    FROM transaction_feed GROUP BY delivery_date
), sent AS (
    SELECT transaction_id, delivery_date, next_date, min(sold_at)::DATE AS sale_day
    FROM feed_lines JOIN deliveries USING (delivery_date) WHERE transaction_id IS NOT NULL GROUP BY ALL
), days AS (
    SELECT delivery_date, next_date, sale_day, count(*) AS purchases FROM sent WHERE sale_day IS NOT NULL GROUP BY ALL
), full_days AS (
    SELECT d.delivery_date, d.sale_day, max(d.purchases) OVER (PARTITION BY d.delivery_date) AS busiest
    FROM days d LEFT JOIN days earlier ON earlier.next_date = d.delivery_date AND earlier.sale_day = d.sale_day
    QUALIFY d.purchases = busiest OR 5 * d.purchases >= busiest AND 2 * d.purchases >= coalesce(earlier.purchases, 0)
)
SELECT s.transaction_id, s.sale_day, s.delivery_date AS last_delivery, s.next_date AS missing_from
FROM sent s
WHERE s.delivery_date = (SELECT max(delivery_date) FROM sent WHERE transaction_id = s.transaction_id)
  AND s.sale_day >= (SELECT min(sale_day) FROM full_days WHERE delivery_date = s.next_date)
