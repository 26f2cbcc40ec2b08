SELECT transaction_detail_id, transaction_id,
       CASE WHEN quantity IS NULL OR unit_price IS NULL OR line_price IS NULL THEN 'incomplete'
            WHEN abs(line_price - quantity * unit_price) > 0.005 THEN 'differs' END AS problem,
       total_price, quantity * unit_price AS expected_price
FROM read_details WHERE problem IS NOT NULL
