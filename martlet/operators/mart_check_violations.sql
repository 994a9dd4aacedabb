-- Every broken order and line check over the order and line facts.
SELECT 'sales_order' AS table_name, sales_order_id, CAST(NULL AS INTEGER) AS line_number, rule
FROM $quarantined_orders
UNION ALL
SELECT 'sales_order_line', sales_order_id, line_number, rule
FROM $line_rule_violations
