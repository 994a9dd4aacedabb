-- Per customer: display name under the naming rule, territory name and segment.
SELECT CAST(c.customer_id AS BIGINT) AS customer_id,
       CASE $name_rule
           WHEN 'store_first' THEN coalesce(s.name, p.first_name || ' ' || p.last_name)
           WHEN 'store_first_lenient' THEN coalesce(s.name, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, ''))
           WHEN 'person_first' THEN CASE WHEN p.first_name IS NOT NULL AND p.last_name IS NOT NULL
                                         THEN p.first_name || ' ' || p.last_name ELSE s.name END
       END AS customer_name,
       t.name AS region,
       CASE WHEN c.person_id IS NOT NULL THEN 'Consumer' WHEN c.store_id IS NOT NULL THEN 'Store' ELSE 'Unknown' END
           AS segment
FROM sales_customer c
LEFT JOIN person p ON p.business_entity_id = c.person_id
LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
