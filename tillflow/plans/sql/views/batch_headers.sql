-- The staged headers with their finite amount.
SELECT *, CASE WHEN isfinite(total_amount) THEN total_amount END AS amount FROM staged_transactions
