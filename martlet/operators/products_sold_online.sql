-- Distinct product ids on lines of online current orders in a half-open window.
SELECT DISTINCT CAST(l.product_id AS BIGINT) AS product_id
FROM $distinct_order_lines l
JOIN $current_order_headers h ON h.sales_order_id = l.sales_order_id
WHERE h.online_order_flag AND h.order_date >= $online_start AND h.order_date < $online_end
