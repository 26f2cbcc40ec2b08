WITH deliveries AS (
    SELECT delivery_date, lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
    FROM transaction_feed GROUP BY delivery_date
), contents AS (
    SELECT delivery_date, transaction_id,
           list_sort(list(DISTINCT (store_id, customer_id, sold_at, total_amount))) AS headers,
           list_sort(list(DISTINCT (
               transaction_detail_id, product_id, campaign_id, quantity, total_price, price_at_purchase))) AS details
    FROM feed_lines WHERE NOT broken GROUP BY ALL
), earlier AS (
    SELECT next_date AS delivery_date, transaction_id, headers, details
    FROM contents JOIN deliveries USING (delivery_date) WHERE next_date IS NOT NULL
)
SELECT delivery_date, transaction_id,
       CASE WHEN e.headers IS NULL THEN 'added'
            WHEN c.headers IS NULL THEN 'dropped'
            WHEN c.details IS NOT DISTINCT FROM e.details THEN 'header'
            WHEN c.headers IS NOT DISTINCT FROM e.headers THEN 'details'
            ELSE 'both' END AS change_type
FROM contents c FULL JOIN earlier e USING (delivery_date, transaction_id)
WHERE c.headers IS DISTINCT FROM e.headers OR c.details IS DISTINCT FROM e.details
