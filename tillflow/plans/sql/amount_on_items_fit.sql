SELECT store_id, count(*) AS transaction_count,
       CASE WHEN count(DISTINCT item_count) > 1 THEN regr_slope(amount, item_count) END AS slope,
       CASE WHEN count(DISTINCT item_count) > 1 THEN regr_intercept(amount, item_count) END AS intercept,
       CASE WHEN count(DISTINCT item_count) > 1 AND count(DISTINCT amount) > 1
            THEN regr_r2(amount, item_count) END AS r_squared
FROM sized_headers WHERE store_id IS NOT NULL AND amount IS NOT NULL GROUP BY store_id
