-- Rows written and set aside per mart table by a build.
SELECT 'customer' AS table_name, (SELECT count(*) FROM sales_customer) AS rows_written, 0 AS rows_quarantined
UNION ALL SELECT 'product', (SELECT count(*) FROM product), 0
UNION ALL SELECT 'sales_order', (SELECT count(*) FROM $mart_orders),
                 (SELECT count(DISTINCT sales_order_id) FROM $quarantined_orders)
UNION ALL SELECT 'sales_order_line', (SELECT count(*) FROM $mart_lines),
                 (SELECT count(*) FROM (SELECT DISTINCT sales_order_id, line_number FROM $mart_line_violations))
