-- One current row per order: the highest revision of each sales_order_id.
SELECT *
FROM sales_order_header
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
