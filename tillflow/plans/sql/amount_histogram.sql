WITH ends AS (
    SELECT min(amount) - if(min(amount) = max(amount), 0.5, 0) AS lo,
           max(amount) + if(min(amount) = max(amount), 0.5, 0) AS hi
    FROM read_headers HAVING count(amount) > 0
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge,
       (SELECT count(amount) FROM read_headers WHERE least(floor((amount - lo) * 20 / (hi - lo)), 19) = bin_no)
           AS transaction_count
FROM (SELECT *, unnest(range(20)) AS bin_no FROM ends)
