WITH sales AS (
    SELECT product_id, coalesce(sum(line_price), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM read_details WHERE product_id IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT product_id, row_number() OVER (ORDER BY round(revenue, 2) DESC, product_id) AS product_rank, revenue, units,
           CASE WHEN round(sum(revenue) OVER (), 2) <> 0 THEN 100 * revenue / sum(revenue) OVER () END AS share_percent
    FROM sales
)
SELECT *, sum(share_percent) OVER (ORDER BY product_rank) AS cumulative_percent FROM shares
