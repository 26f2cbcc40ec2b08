WITH flagged AS (
    SELECT *,
           EXISTS (FROM stored_details s WHERE s.transaction_detail_id = f.transaction_detail_id
                                           AND s.transaction_id IS DISTINCT FROM f.transaction_id)
           OR EXISTS (FROM feed_lines e WHERE e.transaction_detail_id = f.transaction_detail_id AND NOT e.broken
                                          AND e.delivery_date <= f.delivery_date
                                          AND e.transaction_id <> f.transaction_id) AS clash
    FROM feed_lines f
), offers AS (
    SELECT delivery_date, transaction_id, count(*) AS feed_rows,
           CASE WHEN bool_or(broken) THEN 'broken'
                WHEN count(DISTINCT (store_id, customer_id, sold_at, total_amount)) > 1 THEN 'conflict'
                WHEN count(DISTINCT transaction_detail_id) < count(DISTINCT (
                    transaction_detail_id, product_id, campaign_id, quantity, total_price, price_at_purchase
                )) THEN 'conflict'
                WHEN bool_or(clash) THEN 'key_clash' END AS objection
    FROM flagged GROUP BY ALL
)
SELECT delivery_date, transaction_id,
       CASE WHEN objection IS NOT NULL THEN objection
            WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'resent'
            WHEN row_number() OVER (PARTITION BY transaction_id, objection ORDER BY delivery_date) > 1 THEN 'resent'
            ELSE 'loaded' END AS outcome,
       feed_rows
FROM offers
