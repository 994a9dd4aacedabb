-- The mart's sales_order table after a build: order facts that break no order rule.
SELECT * FROM $load_orders
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM $quarantined_orders)
