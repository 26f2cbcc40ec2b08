WITH deliveries AS (
    SELECT delivery_date, count(*) AS feed_rows, bool_or(mismatch) AS mismatch, bool_or(broken) AS broken
    FROM feed_lines GROUP BY ALL
), added AS (
    SELECT delivery_date, count(*) FILTER (record_type = 'header') AS headers,
           count(*) FILTER (record_type = 'detail') AS details
    FROM appended_records GROUP BY ALL
)
SELECT delivery_date, feed_rows,
       CASE WHEN mismatch THEN 'id_mismatch'
            WHEN broken THEN 'bad_value'
            WHEN delivery_date NOT IN (FROM accepted_deliveries) THEN 'duplicate_key'
            WHEN headers IS NULL THEN 'nothing_new'
            ELSE 'loaded' END AS status,
       coalesce(headers, 0) AS headers_added, coalesce(details, 0) AS details_added
FROM deliveries LEFT JOIN added USING (delivery_date)
