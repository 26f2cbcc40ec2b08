WITH records AS (FROM stored_records UNION ALL BY NAME FROM appended_records)
SELECT transaction_id, max(delivery_date) FILTER (record_type = 'header') AS loaded_on,
       count(*) FILTER (record_type = 'detail') AS detail_count
FROM records GROUP BY transaction_id HAVING bool_or(record_type = 'header')
