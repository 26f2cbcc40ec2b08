WITH visits AS (
    SELECT customer_id, sale_month, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM read_headers WHERE customer_id IS NOT NULL AND sale_month IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_percent
FROM visits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, sale_month, cohort_size
