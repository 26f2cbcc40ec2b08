-- The stored details with their finite prices.
SELECT *, CASE WHEN isfinite(total_price) THEN total_price END AS line_price,
          CASE WHEN isfinite(price_at_purchase) THEN price_at_purchase END AS unit_price
FROM stored_details
