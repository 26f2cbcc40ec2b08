-- The feed's rows as read, with the header's numbers as written and whether the row is broken.
WITH typed AS (
    SELECT delivery_date,
           max(as_integer) FILTER (column_name = 'transaction_id') AS transaction_id,
           max(as_integer) FILTER (column_name = 'store_id') AS store_id,
           max(as_integer) FILTER (column_name = 'customer_id') AS customer_id,
           max(as_amount) FILTER (column_name = 'total_amount') AS total_amount,
           max(as_integer) FILTER (column_name = 'transaction_detail_id') AS transaction_detail_id,
           max(as_integer) FILTER (column_name = 'product_id') AS product_id,
           max(as_integer) FILTER (column_name = 'campaign_id') AS campaign_id,
           max(as_integer) FILTER (column_name = 'quantity') AS quantity,
           max(as_amount) FILTER (column_name = 'total_price') AS total_price,
           max(as_amount) FILTER (column_name = 'price_at_purchase') AS price_at_purchase,
           max(written) FILTER (column_name = 'transaction_id') AS id_text,
           max(written) FILTER (column_name = 'transaction_id_1') AS id_1_text,
           max(written) FILTER (column_name = 'store_id') AS store_text,
           max(written) FILTER (column_name = 'customer_id') AS customer_text,
           max(written) FILTER (column_name = 'transaction_date') AS date_text,
           max(written) FILTER (column_name = 'total_amount') AS amount_text,
           bool_or(bad_number) AS bad_number
    FROM feed_cells
    GROUP BY row_no, delivery_date
)
SELECT typed.*, iso_at AS sold_at, strftime(iso_at, '%Y-%m-%d %H:%M:%S') AS transaction_date,
       (id_text = id_1_text) IS NOT TRUE AS mismatch,
       mismatch OR transaction_detail_id IS NULL OR bad_number AS broken
FROM typed LEFT JOIN date_readings USING (date_text)
