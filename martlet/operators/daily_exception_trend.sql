-- Distinct orders and revenue at risk per order day and exception type, all history.
WITH hdr AS (SELECT * FROM $current_order_headers),
lns AS (SELECT * FROM $distinct_order_lines),
typed AS (
    SELECT CAST(h.order_date AS DATE) AS order_day, l.sales_order_id, l.line_total,
           CASE WHEN l.unit_price <= 0 THEN 'NegativePrice'
                WHEN pr.sell_end_date <= h.order_date THEN 'DiscontinuedSKU' END AS exception_type
    FROM lns l
    JOIN hdr h ON h.sales_order_id = l.sales_order_id
    JOIN product pr ON pr.product_id = l.product_id
)
SELECT order_day, exception_type, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders,
       CAST(sum(line_total) AS DECIMAL(38, 6)) AS revenue_at_risk
FROM typed
WHERE exception_type IS NOT NULL
GROUP BY order_day, exception_type
ORDER BY order_day DESC, exception_type
$limit_clause
