SELECT store_name, total_amount FROM name_totals ORDER BY store_name
