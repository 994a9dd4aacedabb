-- The top orders as exported to CSV: four columns, names trimmed.
SELECT sales_order_id, order_date, trim(customer_name) AS customer_name, total_due
FROM $top_orders
ORDER BY total_due DESC, sales_order_id
