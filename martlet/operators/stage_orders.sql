-- Order facts of the window, rolled up from the window's staged lines, with the dominant product.
WITH sl AS (SELECT * FROM $stage_lines),
sums AS (
    SELECT sales_order_id,
           sum(CAST(line_amount_full * 10000 AS HUGEINT) * CAST(disc_rate_capped * 1000 AS HUGEINT)) AS n,
           sum(CAST(line_amount_full * 10000 AS HUGEINT)) AS d,
           sum(line_amount_net) AS net_total
    FROM sl GROUP BY sales_order_id
),
roll AS (
    SELECT sales_order_id,
           CAST(CASE WHEN n = 0 OR d = 0 THEN 0
                     WHEN (n > 0) = (d > 0) AND abs(n) > 500 * abs(d) THEN 0.5
                     ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(18, 0))
                          * CAST(0.001 AS DECIMAL(4, 3)) END AS DECIMAL(4, 3)) AS promo_rate,
           CAST(net_total AS DECIMAL(19, 4)) AS net_total
    FROM sums
),
best AS (
    SELECT sales_order_id, product_id
    FROM (SELECT sales_order_id, product_id, sum(line_amount_full) AS s FROM sl GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY s DESC, product_id) = 1
)
SELECT CAST(h.sales_order_id AS BIGINT) AS sales_order_id, CAST(h.customer_id AS BIGINT) AS customer_id, h.order_date,
       CASE WHEN h.online_order_flag THEN 'AWD' ELSE 'B2B' END AS channel, h.status,
       CASE h.status WHEN 1 THEN 'InProcess' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                     WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' ELSE 'Unknown' END AS status_desc,
       h.territory_id, tr.tax_region, h.sub_total, h.tax_amt, h.freight,
       CAST(b.product_id AS BIGINT) AS dominant_product_id,
       CAST(coalesce(r.promo_rate, 0) AS DECIMAL(4, 3)) AS promo_rate, r.net_total AS total_due
FROM $load_window_orders h
LEFT JOIN roll r ON r.sales_order_id = h.sales_order_id
LEFT JOIN best b ON b.sales_order_id = h.sales_order_id
LEFT JOIN $tax_region tr ON tr.sales_order_id = h.sales_order_id
