SELECT (cell // 24)::INT AS weekday_no, (cell % 24)::INT AS hour_no, count(sold_at) AS transaction_count
FROM range(168) AS cells(cell) LEFT JOIN read_headers ON cell = (isodow(sold_at) - 1) * 24 + hour(sold_at)
GROUP BY cell
