WITH delays AS (
    SELECT (delivery_date - min(sold_at)::DATE)::INT AS delay_days
    FROM feed_lines ANTI JOIN stored_transactions USING (transaction_id)
    WHERE NOT broken
    GROUP BY transaction_id, delivery_date
    QUALIFY delivery_date = min(delivery_date) OVER (PARTITION BY transaction_id)
)
SELECT delay_days, count(*) AS transaction_count,
       100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_percent
FROM delays WHERE delay_days IS NOT NULL GROUP BY delay_days
