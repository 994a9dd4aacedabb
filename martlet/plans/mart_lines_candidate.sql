-- Line facts over the orders written to the mart, numbered before filtering.
SELECT * FROM $load_order_lines
WHERE sales_order_id IN (SELECT sales_order_id FROM $mart_orders)
