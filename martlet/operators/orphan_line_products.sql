-- Product ids on lines with no product row, with their lines, orders and value.
SELECT CAST(product_id AS BIGINT) AS product_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders, CAST(sum(line_total) AS DECIMAL(38, 6)) AS line_total
FROM $distinct_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id)
GROUP BY product_id
