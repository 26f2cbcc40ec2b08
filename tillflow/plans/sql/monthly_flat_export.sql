SELECT coalesce(strftime(sale_day, '%Y-%m'), 'undated') AS folder, sum(coalesce(lines, 1))::BIGINT AS line_count,
       count(*) AS transaction_count, coalesce(sum(amount), 0) AS header_total, coalesce(sum(priced), 0) AS line_total
FROM read_headers
LEFT JOIN (SELECT transaction_id, count(*) AS lines, sum(line_price) AS priced FROM read_details GROUP BY ALL)
USING (transaction_id)
GROUP BY ALL
