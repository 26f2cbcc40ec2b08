WITH deliveries AS (
    SELECT DISTINCT delivery_date FROM transaction_feed
), first_sent AS (
    SELECT delivery_date, max(total_amount) AS amount
    FROM feed_lines ANTI JOIN stored_transactions USING (transaction_id)
    WHERE NOT broken
    GROUP BY transaction_id, delivery_date
    QUALIFY delivery_date = min(delivery_date) OVER (PARTITION BY transaction_id)
), pooled AS (
    SELECT delivery_date, amount, true AS is_new FROM first_sent
    UNION ALL
    SELECT delivery_date, amount, false FROM deliveries, read_headers
), gaps AS (
    SELECT delivery_date, count(*) FILTER (is_new) OVER whole AS n, count(*) FILTER (NOT is_new) OVER whole AS m,
           count(*) FILTER (is_new) OVER so_far AS n_so_far, count(*) FILTER (NOT is_new) OVER so_far AS m_so_far
    FROM pooled WHERE amount IS NOT NULL
    WINDOW whole AS (PARTITION BY delivery_date), so_far AS (PARTITION BY delivery_date ORDER BY amount)
)
SELECT delivery_date, coalesce(max(n), 0) AS amount_count,
       max(abs(n_so_far / nullif(n, 0) - m_so_far / nullif(m, 0))) AS distance,
       1.358 * sqrt(1 / nullif(max(n), 0) + 1 / nullif(max(m), 0)) AS threshold, distance > threshold AS drifted
FROM deliveries LEFT JOIN gaps USING (delivery_date) GROUP BY delivery_date
