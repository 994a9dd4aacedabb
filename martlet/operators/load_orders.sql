-- The mart order fact, before validation.
SELECT CAST(h.sales_order_id AS BIGINT) AS sales_order_id, CAST(h.customer_id AS BIGINT) AS customer_id, h.order_date,
       CASE WHEN h.online_order_flag THEN 'AWD' ELSE 'B2B' END AS channel, h.status,
       CASE h.status WHEN 1 THEN 'InProcess' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                     WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' ELSE 'Unknown' END AS status_desc,
       h.territory_id, tr.tax_region, h.sub_total, h.tax_amt, h.freight, dp.promo_code,
       CAST(coalesce(r.promo_rate, 0) AS DECIMAL(4, 3)) AS promo_rate, r.net_total AS total_due,
       $loaded_at AS created_at, $loaded_at AS updated_at
FROM $current_order_headers h
LEFT JOIN $order_rollup r ON r.sales_order_id = h.sales_order_id
LEFT JOIN $dominant_promo dp ON dp.sales_order_id = h.sales_order_id
LEFT JOIN $tax_region tr ON tr.sales_order_id = h.sales_order_id
