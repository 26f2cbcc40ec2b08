WITH lines AS (
    FROM read_details LEFT JOIN read_headers USING (transaction_id)
), refunds AS (
    SELECT transaction_detail_id, false AS in_ledger, customer_id, product_id, sold_at, quantity, unit_price FROM lines
    UNION ALL
    SELECT transaction_detail_id, true, customer_id, product_id, stored_at, quantity,
           CASE WHEN isfinite(price_at_purchase) THEN price_at_purchase END
    FROM refund_lines LEFT JOIN date_readings ON transaction_date = date_text
), traced AS (
    SELECT r.*, p.transaction_detail_id AS purchase_detail_id, p.unit_price AS paid_price, p.quantity AS bought,
           (r.sold_at::DATE - p.sale_day)::INT AS days_kept
    FROM (FROM refunds WHERE quantity < 0) r
    LEFT JOIN (FROM lines WHERE quantity > 0) p
           ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.sold_at <= r.sold_at
    QUALIFY row_number() OVER (PARTITION BY r.in_ledger, r.transaction_detail_id
                               ORDER BY p.sold_at DESC, p.transaction_detail_id DESC) = 1
)
SELECT transaction_detail_id, in_ledger, customer_id, product_id, unit_price AS refunded_price, purchase_detail_id,
       paid_price, days_kept,
       CASE WHEN customer_id IS NULL OR product_id IS NULL OR sold_at IS NULL THEN 'untraceable'
            WHEN purchase_detail_id IS NULL THEN 'no_purchase'
            WHEN -sum(quantity) OVER so_far > bought THEN 'over_quantity'
            WHEN unit_price IS NULL OR paid_price IS NULL THEN 'unpriced'
            WHEN unit_price - paid_price > 0.005 THEN 'overpaid'
            ELSE 'matched' END AS finding
FROM traced
WINDOW so_far AS (PARTITION BY purchase_detail_id ORDER BY sold_at, in_ledger, transaction_detail_id)
