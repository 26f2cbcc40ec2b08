-- The stored headers with their time as read and their finite amount.
SELECT t.*, stored_at AS sold_at, stored_at::DATE AS sale_day, date_trunc('month', stored_at)::DATE AS sale_month,
       CASE WHEN isfinite(total_amount) THEN total_amount END AS amount
FROM stored_transactions t LEFT JOIN date_readings ON transaction_date = date_text
