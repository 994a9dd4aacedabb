-- Mart customers and products that the sources did not hold yet, with their mart orders or lines.
SELECT 'customer' AS table_name, c.customer_id AS id, (SELECT count(*) FROM $mart_orders o WHERE o.customer_id = c.customer_id) AS dependent_rows
FROM sales_customer c WHERE c.modified_date >= $set_back_to
UNION ALL
SELECT 'product', p.product_id, (SELECT count(*) FROM $mart_lines l WHERE l.product_id = p.product_id)
FROM product p WHERE p.modified_date >= $set_back_to
