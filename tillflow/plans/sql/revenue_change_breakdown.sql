WITH used AS (
    SELECT sale_month, product_id, quantity, line_price, (product_id IS NOT NULL AND quantity > 0) IS TRUE AS is_sale
    FROM read_details JOIN read_headers USING (transaction_id)
    WHERE sale_month IS NOT NULL AND line_price IS NOT NULL
), month_totals AS (
    SELECT sale_month, fsum(line_price) AS revenue, coalesce(fsum(line_price) FILTER (NOT is_sale), 0) AS other
    FROM used GROUP BY sale_month
), sold AS (
    SELECT sale_month, product_id, sum(quantity) AS q, fsum(line_price) AS r FROM used WHERE is_sale GROUP BY ALL
), sold_before AS (
    SELECT (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, product_id, q AS q0, r AS r0 FROM sold
), effects AS (
    SELECT sale_month, fsum((q - q0) * r0 / q0) AS volume, fsum(r - q * r0 / q0) AS price,
           fsum(r) FILTER (q0 IS NULL) AS entered, fsum(-r0) FILTER (q IS NULL) AS exited
    FROM sold FULL JOIN sold_before USING (sale_month, product_id) GROUP BY ALL
)
SELECT m.sale_month, m.revenue, coalesce(volume, 0) AS volume_effect, coalesce(price, 0) AS price_effect,
       coalesce(entered, 0) AS entry_effect, coalesce(exited, 0) AS exit_effect,
       m.other - coalesce(earlier.other, 0) AS other_effect
FROM month_totals m
LEFT JOIN effects e ON e.sale_month = m.sale_month
LEFT JOIN month_totals earlier ON earlier.sale_month + INTERVAL 1 MONTH = m.sale_month
