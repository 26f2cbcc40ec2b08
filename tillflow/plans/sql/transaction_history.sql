WITH states AS (
    FROM (SELECT DISTINCT transaction_id, delivery_date, store_id, customer_id, transaction_date, total_amount,
                 (store_id, customer_id, transaction_date, total_amount) AS state
          FROM feed_lines WHERE NOT broken)
    QUALIFY count(*) OVER (PARTITION BY transaction_id, delivery_date) = 1
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY delivery_date)
)
SELECT transaction_id, (row_number() OVER in_order)::INT AS version_no, delivery_date AS valid_from,
       lead(delivery_date) OVER in_order AS valid_to, store_id, customer_id, transaction_date, total_amount
FROM starts WINDOW in_order AS (PARTITION BY transaction_id ORDER BY delivery_date)
