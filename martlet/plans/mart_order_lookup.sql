-- The order with the greatest total, with its lines.
SELECT o.sales_order_id, l.line_number, o.order_date, o.customer_id, o.channel, o.status_desc, o.total_due, l.product_id,
       l.quantity, l.unit_price, l.discount_rate, l.promo_code, l.line_amount
FROM (SELECT * FROM $load_orders ORDER BY total_due DESC NULLS LAST, sales_order_id LIMIT 1) o
JOIN $load_order_lines l ON l.sales_order_id = o.sales_order_id
