WITH keys AS (
    SELECT 'header' AS record_type, transaction_id AS record_id, count(*) AS staged_rows,
           count(DISTINCT (store_id, customer_id, transaction_date, amount)) AS versions,
           bool_or(transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)) AS in_delta
    FROM batch_headers GROUP BY transaction_id
    UNION ALL
    SELECT 'detail', transaction_detail_id, count(*),
           count(DISTINCT (transaction_id, product_id, campaign_id, quantity, line_price, unit_price)),
           bool_or(transaction_id NOT IN (SELECT transaction_id FROM stored_transactions))
    FROM batch_details GROUP BY transaction_detail_id
)
SELECT k.record_type, k.record_id, staged_rows, versions, s.record_id IS NOT NULL AS already_stored, in_delta
FROM keys k LEFT JOIN stored_records s USING (record_type, record_id)
WHERE staged_rows > 1 OR already_stored OR k.record_id IS NULL
