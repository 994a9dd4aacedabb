-- The 48-hour exception grid, with the optional type, region and promo filters.
WITH hdr AS (SELECT * FROM $current_order_headers),
lns AS (SELECT * FROM $distinct_order_lines),
cust AS (
    SELECT c.customer_id, t.name AS region,
           coalesce(s.name, p.first_name || ' ' || p.last_name) AS customer_name
    FROM sales_customer c
    LEFT JOIN person p ON p.business_entity_id = c.person_id
    LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
    LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
),
win AS (
    SELECT h.sales_order_id, h.customer_id, c.customer_id IS NOT NULL AS has_customer, c.customer_name
    FROM hdr h LEFT JOIN cust c ON c.customer_id = h.customer_id
    WHERE h.order_date >= $as_of - INTERVAL 48 HOUR AND h.order_date < $as_of
      AND ($region IS NULL OR lower(rtrim(c.region)) = lower(rtrim($region)))
),
matched AS (
    SELECT l.sales_order_id, l.line_total, l.unit_price, pr.sell_end_date,
           CASE WHEN o.special_offer_id IS NULL OR o.description IS NULL
                     OR left(replace(o.description, ' ', ''), 12) = ''
                THEN 'SO' || CAST(l.special_offer_id AS VARCHAR)
                ELSE left(replace(o.description, ' ', ''), 12) END AS promo_code
    FROM lns l
    JOIN win w ON w.sales_order_id = l.sales_order_id
    JOIN product pr ON pr.product_id = l.product_id
    LEFT JOIN special_offer o ON o.special_offer_id = l.special_offer_id
),
fit AS (
    SELECT *, ($promo IS NULL OR promo_code ILIKE '%' || $promo || '%') AS fits FROM matched
),
grid AS (
    SELECT w.sales_order_id AS order_id, 'MissingCustomer' AS exception_type,
           count(f.sales_order_id) AS n, coalesce(sum(f.line_total), 0) AS revenue
    FROM win w LEFT JOIN fit f ON f.sales_order_id = w.sales_order_id
    WHERE w.customer_name IS NULL
    GROUP BY w.sales_order_id
    HAVING $promo IS NULL OR bool_or(coalesce(f.fits, false))
    UNION ALL
    SELECT w.sales_order_id, 'NoLines', 0, 0
    FROM win w
    WHERE $promo IS NULL
      AND NOT EXISTS (SELECT 1 FROM sales_order_detail d WHERE d.sales_order_id = w.sales_order_id)
    UNION ALL
    SELECT f.sales_order_id, 'NegativePrice', count(*), sum(f.line_total)
    FROM fit f JOIN win w ON w.sales_order_id = f.sales_order_id
    WHERE w.has_customer AND f.unit_price <= 0 AND f.fits
    GROUP BY f.sales_order_id
    UNION ALL
    SELECT f.sales_order_id, 'DiscontinuedSKU', count(*), sum(f.line_total)
    FROM fit f JOIN win w ON w.sales_order_id = f.sales_order_id
    WHERE w.has_customer AND f.sell_end_date <= $as_of AND f.fits
    GROUP BY f.sales_order_id
)
SELECT CAST(order_id AS BIGINT) AS order_id, exception_type,
       CAST(n AS BIGINT) AS count_affected_lines, CAST(revenue AS DECIMAL(38, 6)) AS revenue_at_risk
FROM grid
WHERE $exception_type IS NULL OR lower(rtrim(exception_type)) = lower(rtrim($exception_type))
ORDER BY exception_type, order_id
