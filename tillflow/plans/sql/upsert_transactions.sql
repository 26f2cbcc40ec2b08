WITH header_rows AS (
    FROM (SELECT DISTINCT ON (transaction_id, store_id, customer_id, transaction_date, amount) * FROM batch_headers)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
), detail_rows AS (
    FROM (SELECT DISTINCT ON (transaction_detail_id, transaction_id, product_id, campaign_id, quantity,
                              line_price, unit_price) * FROM batch_details)
    QUALIFY count(transaction_detail_id) OVER (PARTITION BY transaction_detail_id) = 1
), changes AS (
    SELECT 'header' AS record_type, transaction_id AS record_id, b.* EXCLUDE (amount),
           if(s.transaction_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM header_rows b LEFT JOIN read_headers s USING (transaction_id)
    WHERE (b.transaction_id, b.store_id, b.customer_id, b.transaction_date, b.amount)
          IS DISTINCT FROM (s.transaction_id, s.store_id, s.customer_id, s.transaction_date, s.amount)
    UNION ALL BY NAME
    SELECT 'detail' AS record_type, transaction_detail_id AS record_id,
           b.* EXCLUDE (transaction_detail_id, line_price, unit_price),
           if(s.transaction_detail_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM detail_rows b LEFT JOIN read_details s USING (transaction_detail_id)
    WHERE b.transaction_id IN (SELECT transaction_id FROM stored_transactions
                               UNION SELECT transaction_id FROM header_rows)
      AND (s.transaction_detail_id IS NULL
           OR (b.transaction_id, b.product_id, b.campaign_id, b.quantity, b.line_price, b.unit_price)
              IS DISTINCT FROM (s.transaction_id, s.product_id, s.campaign_id, s.quantity, s.line_price, s.unit_price))
)
SELECT *, 'kept' AS merge_action FROM stored_records ANTI JOIN changes USING (record_type, record_id)
UNION ALL BY NAME
FROM changes
