SELECT delivery_date, column_name, count(*) AS feed_rows, count(*) - count(written) AS missing_count,
       count(written) FILTER (bad_number OR column_name = 'transaction_date' AND iso_at IS NULL) AS unreadable_count,
       count(DISTINCT written) AS distinct_count, max(length(written))::INT AS max_length
FROM feed_cells LEFT JOIN date_readings ON raw_value = date_text
GROUP BY ALL
