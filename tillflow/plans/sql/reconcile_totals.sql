SELECT transaction_id,
       CASE WHEN count(transaction_detail_id) = 0 THEN 'no_details'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN count(line_price) < count(*) THEN 'unpriced_line'
            WHEN abs(amount - sum(line_price)) > 0.005 THEN 'differs' END AS problem,
       total_amount, count(transaction_detail_id) AS line_count, sum(line_price) AS line_total
FROM read_headers LEFT JOIN read_details USING (transaction_id)
GROUP BY transaction_id, total_amount, amount HAVING problem IS NOT NULL
