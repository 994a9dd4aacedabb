-- Online current orders per customer id in a half-open window.
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(count(*) AS BIGINT) AS online_orders
FROM $current_order_headers
WHERE online_order_flag AND order_date >= $online_start AND order_date < $online_end
GROUP BY customer_id
