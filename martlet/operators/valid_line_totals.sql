-- Per order, count and exact sum of its valid lines at the instant.
SELECT CAST(l.sales_order_id AS BIGINT) AS sales_order_id, CAST(count(*) AS BIGINT) AS lines_count,
       CAST(sum(l.line_total) AS DECIMAL(38, 6)) AS lines_subtotal
FROM $distinct_order_lines l
JOIN product p ON p.product_id = l.product_id
WHERE l.order_qty > 0 AND l.unit_price > 0 AND (p.sell_end_date IS NULL OR p.sell_end_date > $as_of)
GROUP BY l.sales_order_id
