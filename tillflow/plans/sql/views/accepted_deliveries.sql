-- The deliveries that the daily load accepts, found by walking through them in date order.
WITH RECURSIVE deliveries AS (
    SELECT delivery_date, bool_or(broken) AS broken, row_number() OVER (ORDER BY delivery_date) AS step
    FROM feed_lines GROUP BY delivery_date
), unstored AS (
    SELECT f.delivery_date, f.transaction_id, transaction_detail_id,
           (id_text, store_text, customer_text, sold_at, amount_text) AS header,
           list(DISTINCT f.delivery_date) OVER (PARTITION BY f.transaction_id) AS sent_on,
           s.transaction_detail_id IS NOT NULL
           AND (f.transaction_id, f.product_id, f.campaign_id, f.quantity, f.total_price, f.price_at_purchase)
               IS DISTINCT FROM (s.transaction_id, s.product_id, s.campaign_id, s.quantity, line_price, unit_price)
               AS stored_otherwise
    FROM feed_lines f LEFT JOIN read_details s USING (transaction_detail_id)
    WHERE NOT broken AND f.transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
), walk(step, accepted) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT step, CASE WHEN NOT broken AND (
        SELECT count(DISTINCT header) = count(DISTINCT transaction_id)
               AND count(*) = count(DISTINCT transaction_detail_id)
               AND count(*) FILTER (stored_otherwise) = 0
        FROM unstored WHERE unstored.delivery_date = list_min(list_intersect(sent_on, tried))
    ) THEN tried ELSE accepted END
    FROM (SELECT d.step, broken, accepted, list_append(accepted, delivery_date) AS tried
          FROM walk JOIN deliveries d ON d.step = walk.step + 1)
)
SELECT DISTINCT unnest(accepted) AS delivery_date FROM walk
