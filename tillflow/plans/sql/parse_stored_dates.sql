SELECT transaction_id, sold_at AS parsed_at, sale_day, sale_day::TIMESTAMP AS day_start FROM read_headers
