-- One row per value of the feed: its text unless missing, and what it means as an integer or an amount.
WITH cells AS (
    FROM (SELECT row_number() OVER () AS row_no, transaction_id AS raw_id, transaction_detail_id AS raw_key, *
          FROM transaction_feed)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        transaction_id, store_id, customer_id, transaction_date, total_amount, transaction_detail_id,
        transaction_id_1, product_id, campaign_id, quantity, total_price, price_at_purchase))
)
SELECT *,
       CASE WHEN raw_value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN raw_value END AS written,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?\d+(\.0+)? *')
            THEN try_cast(regexp_extract(raw_value, '-?\d+') AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE) END AS as_amount,
       written IS NOT NULL AND CASE
           WHEN column_name = 'transaction_date' THEN false
           WHEN column_name IN ('total_amount', 'total_price', 'price_at_purchase') THEN as_amount IS NULL
           ELSE as_integer IS NULL END AS bad_number
FROM cells
