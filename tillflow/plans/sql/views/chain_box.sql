-- The box plot of all amounts.
SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median_amount,
       quantile_cont(amount, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM read_headers
