-- The largest current orders by header total due, customer row required.
SELECT CAST(h.sales_order_id AS BIGINT) AS sales_order_id, CAST(h.order_date AS DATE) AS order_date,
       CASE WHEN p.first_name IS NOT NULL AND p.last_name IS NOT NULL
            THEN p.first_name || ' ' || p.last_name ELSE s.name END AS customer_name,
       h.sub_total, h.tax_amt, h.freight, h.total_due
FROM $current_order_headers h
JOIN sales_customer c ON c.customer_id = h.customer_id
LEFT JOIN person p ON p.business_entity_id = c.person_id
LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
ORDER BY h.total_due DESC, h.sales_order_id
LIMIT $n
