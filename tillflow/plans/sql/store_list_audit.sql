WITH listed AS (FROM stores WHERE store_id IS NOT NULL),
findings AS (
    SELECT store_id, 'unlisted' AS finding FROM id_totals ANTI JOIN listed USING (store_id)
    UNION SELECT store_id, 'no_sales' FROM listed ANTI JOIN id_totals USING (store_id)
    UNION SELECT store_id, 'repeated_id' FROM listed GROUP BY store_id HAVING count(*) > 1
    UNION SELECT store_id, 'no_name' FROM listed WHERE store_name IS NULL OR store_name = ''
    UNION SELECT a.store_id, 'shared_name' FROM listed a JOIN listed b USING (store_name)
          WHERE a.store_id <> b.store_id AND store_name <> ''
)
SELECT store_id, finding, coalesce(transaction_count, 0) AS transaction_count, coalesce(total_amount, 0) AS total_amount
FROM findings LEFT JOIN id_totals USING (store_id)
