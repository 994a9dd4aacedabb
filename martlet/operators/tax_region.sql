-- Per order: the ship-to province code, else the first four characters of the order
-- territory's group.
SELECT CAST(h.sales_order_id AS BIGINT) AS sales_order_id,
       CASE WHEN sp.state_province_id IS NOT NULL THEN sp.state_province_code
            ELSE left(t.territory_group, 4) END AS tax_region
FROM $current_order_headers h
LEFT JOIN address a ON a.address_id = h.ship_to_address_id
LEFT JOIN state_province sp ON sp.state_province_id = a.state_province_id
LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
