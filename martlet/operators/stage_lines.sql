-- Line amounts of the window's orders.
SELECT CAST(l.sales_order_detail_id AS BIGINT) AS sales_order_detail_id, CAST(l.sales_order_id AS BIGINT) AS sales_order_id,
       CAST(l.product_id AS BIGINT) AS product_id, l.order_qty, l.unit_price, l.unit_price_discount,
       CAST(l.order_qty * l.unit_price AS DECIMAL(19, 4)) AS line_amount_full,
       CAST(round(least(l.unit_price_discount, 0.5), 3) AS DECIMAL(4, 3)) AS disc_rate_capped,
       CAST(round(l.order_qty * l.unit_price * (1 - least(l.unit_price_discount, 0.5)), 4) AS DECIMAL(19, 4))
           AS line_amount_net
FROM $distinct_order_lines l
WHERE l.sales_order_id IN (SELECT sales_order_id FROM $load_window_orders)
