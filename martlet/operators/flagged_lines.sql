-- The window's matched lines with price flag, ended flag and short promo code.
WITH hdr AS (SELECT * FROM $current_order_headers),
lns AS (SELECT * FROM $distinct_order_lines)
SELECT CAST(l.sales_order_id AS BIGINT) AS sales_order_id, CAST(l.sales_order_detail_id AS BIGINT) AS sales_order_detail_id,
       l.line_total, l.unit_price,
       l.unit_price <= 0 AS is_negative_price,
       coalesce(pr.sell_end_date <= $as_of, false) AS is_discontinued,
       CASE WHEN o.special_offer_id IS NULL OR o.description IS NULL
                 OR left(replace(o.description, ' ', ''), 12) = ''
            THEN 'SO' || CAST(l.special_offer_id AS VARCHAR)
            ELSE left(replace(o.description, ' ', ''), 12) END AS promo_code
FROM lns l
JOIN hdr h ON h.sales_order_id = l.sales_order_id
JOIN product pr ON pr.product_id = l.product_id
LEFT JOIN special_offer o ON o.special_offer_id = l.special_offer_id
WHERE h.order_date >= $as_of - INTERVAL 48 HOUR AND h.order_date < $as_of
