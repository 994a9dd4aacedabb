-- The mart's sales_order_line table after a build: line facts of written orders and products
-- that break no line rule.
SELECT c.* FROM $mart_lines_candidate c
WHERE NOT EXISTS (SELECT 1 FROM $mart_line_violations v
                  WHERE v.sales_order_id = c.sales_order_id AND v.line_number = c.line_number)
