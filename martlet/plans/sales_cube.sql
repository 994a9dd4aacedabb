-- Mart orders and their lines by month, territory and channel, with all subtotals.
WITH sums AS (
    SELECT sales_order_id, sum(quantity) AS units, sum(line_amount) AS net FROM $mart_lines GROUP BY sales_order_id
), orders AS (
    SELECT o.sales_order_id, o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.territory_id, o.channel, s.units, s.net
    FROM $mart_orders o LEFT JOIN sums s ON s.sales_order_id = o.sales_order_id
)
SELECT order_month, territory_id, channel, grouping(order_month) = 1 AS all_months, grouping(territory_id) = 1 AS all_territories,
       grouping(channel) = 1 AS all_channels, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(coalesce(sum(net), 0) AS DECIMAL(38, 7)) AS net_sales
FROM orders GROUP BY CUBE (order_month, territory_id, channel)
