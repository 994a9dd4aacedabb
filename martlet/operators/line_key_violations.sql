-- Repeated raw detail ids, and repeated or partly NULL (order, line number) keys of the line fact.
SELECT 'detail_id' AS key_kind, CAST(sales_order_detail_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM sales_order_detail
GROUP BY sales_order_detail_id
HAVING count(*) > 1
UNION ALL
SELECT 'order_line', coalesce(CAST(sales_order_id AS VARCHAR), 'null') || ':' || coalesce(CAST(line_number AS VARCHAR), 'null'),
       CAST(count(*) AS BIGINT)
FROM $load_order_lines
GROUP BY sales_order_id, line_number
HAVING count(*) > 1 OR sales_order_id IS NULL OR line_number IS NULL
