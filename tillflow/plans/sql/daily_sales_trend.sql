WITH calendar AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM read_headers
), days AS (
    SELECT sale_day, count(transaction_id) AS transaction_count, coalesce(sum(amount), 0) AS total_amount
    FROM calendar LEFT JOIN read_headers USING (sale_day) GROUP BY sale_day
)
SELECT *,
       CASE WHEN row_number() OVER (ORDER BY sale_day) > 6
            THEN avg(total_amount) OVER (ORDER BY sale_day ROWS 6 PRECEDING) END AS mean_7_days,
       sum(total_amount) OVER (ORDER BY sale_day) AS running_total
FROM days
