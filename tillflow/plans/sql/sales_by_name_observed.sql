SELECT store_name, total_amount FROM name_totals WHERE observed_total IS NOT NULL
