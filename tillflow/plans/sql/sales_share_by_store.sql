SELECT store_name, total_amount, share_percent,
       if(share_percent < 0, '-', '') || printf('%.1f%%', abs(share_percent)) AS share_label
FROM name_totals ORDER BY store_name
