SELECT delivery_date, count(*) AS feed_rows, count(*) FILTER (mismatch) AS mismatch_rows,
       count(*) FILTER (broken) AS broken_rows, count(*) - count(sold_at) AS undated_rows,
       count(*) - count(amount_text) AS no_amount_rows
FROM feed_lines GROUP BY delivery_date
