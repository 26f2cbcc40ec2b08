WITH timed AS (
    SELECT *, left(sold_at::VARCHAR, 19)::TIMESTAMP AS rung_at FROM read_headers
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND rung_at <> sale_day
)
SELECT transaction_id, lag(transaction_id) OVER charges AS previous_id, store_id, customer_id, total_amount,
       try_cast(epoch(rung_at - lag(rung_at) OVER charges) AS INT) AS gap_seconds
FROM timed
WINDOW charges AS (PARTITION BY store_id, customer_id, amount ORDER BY rung_at, transaction_id)
QUALIFY gap_seconds <= 60
