-- Sales per store name, each header paired with every matching row of the store list.
SELECT store_name, sum(amount) AS observed_total, coalesce(observed_total, 0) AS total_amount,
       CASE WHEN round(sum(coalesce(sum(amount), 0)) OVER (), 2) <> 0
            THEN 100 * coalesce(sum(amount), 0) / sum(coalesce(sum(amount), 0)) OVER () END AS share_percent
FROM read_headers h JOIN stores s ON h.store_id IS NOT DISTINCT FROM s.store_id
WHERE store_name IS NOT NULL
GROUP BY store_name
