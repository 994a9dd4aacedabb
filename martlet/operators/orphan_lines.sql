-- Distinct lines whose order id matches no header row of any revision.
SELECT CAST(sales_order_detail_id AS BIGINT) AS sales_order_detail_id, CAST(sales_order_id AS BIGINT) AS sales_order_id,
       CAST(product_id AS BIGINT) AS product_id, line_total
FROM $distinct_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = l.sales_order_id)
  AND l.sales_order_id IS NOT NULL
