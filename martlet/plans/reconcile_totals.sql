-- Mart orders whose stored total differs from the sum of their line amounts by more than the
-- tolerance, largest difference first.
WITH sums AS (SELECT sales_order_id, sum(line_amount) AS lines_total FROM $mart_lines GROUP BY sales_order_id)
SELECT o.sales_order_id, o.total_due AS header_total_due, CAST(s.lines_total AS DECIMAL(38, 7)) AS lines_total_due,
       CAST(o.total_due - s.lines_total AS DECIMAL(38, 7)) AS delta
FROM $mart_orders o
JOIN sums s ON s.sales_order_id = o.sales_order_id
WHERE abs(o.total_due - s.lines_total) > 0.01
ORDER BY abs(o.total_due - s.lines_total) DESC, o.sales_order_id
LIMIT 20
