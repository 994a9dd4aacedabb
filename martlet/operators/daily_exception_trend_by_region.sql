-- Distinct orders and revenue at risk per order day, customer territory name and exception type.
WITH hdr AS (SELECT * FROM $current_order_headers),
lns AS (SELECT * FROM $distinct_order_lines),
typed AS (
    SELECT CAST(h.order_date AS DATE) AS order_day, h.customer_id, l.sales_order_id, l.line_total,
           CASE WHEN l.unit_price <= 0 THEN 'NegativePrice'
                WHEN pr.sell_end_date <= h.order_date THEN 'DiscontinuedSKU' END AS exception_type
    FROM lns l
    JOIN hdr h ON h.sales_order_id = l.sales_order_id
    JOIN product pr ON pr.product_id = l.product_id
)
SELECT x.order_day, t.name AS region, x.exception_type, CAST(count(DISTINCT x.sales_order_id) AS BIGINT) AS orders,
       CAST(sum(x.line_total) AS DECIMAL(38, 6)) AS revenue_at_risk
FROM typed x
LEFT JOIN sales_customer c ON c.customer_id = x.customer_id
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
WHERE x.exception_type IS NOT NULL
GROUP BY ALL
