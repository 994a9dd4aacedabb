-- Line fact rows per order month.
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS order_month, count(*) AS rows
FROM $load_order_lines l
JOIN $current_order_headers h ON h.sales_order_id = l.sales_order_id
GROUP BY ALL
