SELECT sale_day::TIMESTAMP AS day_start, count(*) AS transaction_count
FROM read_headers WHERE sale_day IS NOT NULL GROUP BY ALL ORDER BY day_start
