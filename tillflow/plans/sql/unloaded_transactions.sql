WITH offers AS (
    SELECT transaction_id, delivery_date, bool_or(broken) AS broken, max(total_amount) AS total_amount
    FROM feed_lines
    ANTI JOIN stored_transactions USING (transaction_id)
    ANTI JOIN appended_records USING (transaction_id)
    WHERE transaction_id IS NOT NULL GROUP BY ALL
)
SELECT transaction_id, min(delivery_date) OVER own AS first_delivery, delivery_date AS last_delivery,
       count(*) OVER own AS deliveries, total_amount, broken,
       delivery_date = (SELECT max(delivery_date) FROM transaction_feed) AS still_sent
FROM offers
WINDOW own AS (PARTITION BY transaction_id)
QUALIFY delivery_date = max(delivery_date) OVER own
