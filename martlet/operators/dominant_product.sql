-- Per order, the product with the largest gross amount; ties to the smallest product id.
SELECT CAST(sales_order_id AS BIGINT) AS sales_order_id, CAST(product_id AS BIGINT) AS product_id,
       CAST(s AS DECIMAL(19, 4)) AS gross_amount
FROM (SELECT sales_order_id, product_id, sum(order_qty * unit_price) AS s FROM $distinct_order_lines GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY s DESC, product_id) = 1
