PIVOT (SELECT sale_day, strftime(sold_at, 'h%H') AS hour_name FROM read_headers WHERE sale_day IS NOT NULL)
ON hour_name IN ('h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
                 'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23')
USING count(*) GROUP BY sale_day
