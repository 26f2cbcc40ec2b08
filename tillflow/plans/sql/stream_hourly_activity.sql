SELECT date_trunc('hour', sold_at) AS hour_start, count(DISTINCT transaction_id) AS transaction_count
FROM feed_lines WHERE NOT broken AND sold_at IS NOT NULL GROUP BY ALL
