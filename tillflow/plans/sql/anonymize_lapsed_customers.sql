WITH headers AS (
    SELECT 'stored_transactions' AS source, * FROM stored_transactions
    UNION ALL
    SELECT 'staged_transactions', * FROM staged_transactions
), judged AS (
    SELECT *, customer_id IS NOT NULL
              AND count(*) FILTER (stored_at >= DATE '2024-10-01') OVER (PARTITION BY customer_id) = 0 AS erased
    FROM headers LEFT JOIN date_readings ON transaction_date = date_text
)
SELECT source, transaction_id, store_id, CASE WHEN NOT erased THEN customer_id END AS customer_id,
       transaction_date, total_amount, erased
FROM judged
