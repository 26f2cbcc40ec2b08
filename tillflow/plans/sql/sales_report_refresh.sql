SELECT 'per_day' AS chart, sale_day::VARCHAR AS label, count(*)::DOUBLE AS figure
FROM read_headers WHERE sale_day IS NOT NULL GROUP BY sale_day
UNION ALL
SELECT 'mean_total', store_name, avg(total_amount)
FROM id_totals JOIN stores USING (store_id) WHERE store_name IS NOT NULL GROUP BY store_name
UNION ALL
SELECT 'name_total', store_name, total_amount FROM name_totals WHERE observed_total IS NOT NULL
UNION ALL
SELECT 'share', store_name, share_percent FROM name_totals
