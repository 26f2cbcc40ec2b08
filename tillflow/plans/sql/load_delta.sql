WITH faults AS (
    SELECT record_id FROM unseen_records GROUP BY record_type, record_id HAVING count(*) > 1 OR record_id IS NULL
    UNION ALL
    SELECT transaction_detail_id
    FROM batch_details b JOIN read_details s USING (transaction_detail_id)
    WHERE b.transaction_id IN (SELECT transaction_id FROM unseen_records)
      AND (b.transaction_id, b.product_id, b.campaign_id, b.quantity, b.line_price, b.unit_price)
          IS DISTINCT FROM (s.transaction_id, s.product_id, s.campaign_id, s.quantity, s.line_price, s.unit_price)
)
FROM stored_records
UNION ALL BY NAME
FROM unseen_records ANTI JOIN stored_records USING (record_type, record_id) WHERE NOT EXISTS (FROM faults)
