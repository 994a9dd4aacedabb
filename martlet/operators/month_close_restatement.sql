-- Orders and line value per order month, as known at the month's close and now: each month looks at all rows known then.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM sales_order_header
), views AS (
    SELECT m, false AS closed, TIMESTAMP '9999-01-01' AS until FROM months
    UNION ALL SELECT m, true, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) FROM months
), heads AS (
    SELECT DISTINCT v.m, v.closed, v.until, h.sales_order_id,
           last_value(h.order_date) OVER (PARTITION BY v.m, v.closed, h.sales_order_id ORDER BY h.revision_number
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS order_date
    FROM views v JOIN sales_order_header h ON h.modified_date < v.until
), valued AS (
    SELECT o.m, o.closed, o.sales_order_id,
           coalesce((SELECT sum(l.line_total) FROM $distinct_order_lines l
                     WHERE l.sales_order_id = o.sales_order_id AND l.modified_date < o.until), 0) AS value
    FROM heads o WHERE date_trunc('month', o.order_date) = o.m
), sums AS (
    SELECT m, count(*) FILTER (WHERE closed) AS orders_at_close, count(*) FILTER (WHERE NOT closed) AS orders_now,
           CAST(coalesce(sum(value) FILTER (WHERE closed), 0) AS DECIMAL(38, 6)) AS value_at_close,
           CAST(coalesce(sum(value) FILTER (WHERE NOT closed), 0) AS DECIMAL(38, 6)) AS value_now
    FROM valued GROUP BY m
)
SELECT m AS order_month, orders_at_close, orders_now, value_at_close, value_now,
       CAST(value_now - value_at_close AS DECIMAL(38, 6)) AS value_change
FROM sums
