-- Per customer, the latest of its last order (any channel, any time) and the modification
-- times of its customer, person and store rows.
SELECT CAST(c.customer_id AS BIGINT) AS customer_id,
       greatest((SELECT max(h.order_date) FROM $current_order_headers h WHERE h.customer_id = c.customer_id),
                c.modified_date, p.modified_date, s.modified_date) AS last_seen_date
FROM sales_customer c
LEFT JOIN person p ON p.business_entity_id = c.person_id
LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
