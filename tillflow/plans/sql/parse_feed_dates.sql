SELECT date_text, count(*) AS feed_rows, stripped, iso_at AS parsed_at,
       strftime(iso_at, '%Y-%m-%d %H:%M:%S') AS formatted
FROM transaction_feed JOIN date_readings ON transaction_date = date_text
GROUP BY ALL
