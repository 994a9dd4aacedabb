-- Row counts of the four mart tables after a build.
SELECT (SELECT count(*) FROM sales_customer) AS customer_rows, (SELECT count(*) FROM product) AS product_rows,
       (SELECT count(*) FROM $mart_orders) AS sales_order_rows, (SELECT count(*) FROM $mart_lines) AS sales_order_line_rows
