WITH undisputed AS (
    FROM (SELECT DISTINCT ON (transaction_detail_id, transaction_id, product_id, campaign_id, quantity,
                              line_price, unit_price) * FROM batch_details)
    QUALIFY count(transaction_detail_id) OVER (PARTITION BY transaction_detail_id) = 1
)
SELECT * EXCLUDE (line_price, unit_price),
       (SELECT count(*) FROM stored_details s WHERE s.transaction_id = u.transaction_id) AS lines_before
FROM undisputed u
WHERE transaction_id IN (SELECT transaction_id FROM stored_transactions)
  AND transaction_detail_id NOT IN (SELECT transaction_detail_id FROM stored_details)
