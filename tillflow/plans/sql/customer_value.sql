WITH customers AS (
    SELECT customer_id, (max(max(sale_day)) OVER () - max(sale_day))::INT AS recency_days,
           count(*) AS transaction_count, round(coalesce(sum(amount), 0), 2) AS total_amount
    FROM read_headers WHERE customer_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM customers
