-- Current orders whose customer id matches no customer row.
SELECT CAST(sales_order_id AS BIGINT) AS sales_order_id, CAST(customer_id AS BIGINT) AS customer_id, order_date, total_due
FROM $current_order_headers h
WHERE NOT EXISTS (SELECT 1 FROM sales_customer c WHERE c.customer_id = h.customer_id)
