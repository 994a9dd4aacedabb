-- Per distinct line: gross amount, capped rate (3 places), net amount computed with the
-- unrounded capped rate (4 places) and the long promo code.
SELECT CAST(l.sales_order_id AS BIGINT) AS sales_order_id, CAST(l.sales_order_detail_id AS BIGINT) AS sales_order_detail_id,
       CAST(l.product_id AS BIGINT) AS product_id,
       CAST(l.order_qty * l.unit_price AS DECIMAL(19, 4)) AS gross_amount,
       CAST(round(least(l.unit_price_discount, 0.5), 3) AS DECIMAL(4, 3)) AS disc_rate_capped,
       CAST(round(l.order_qty * l.unit_price * (1 - least(l.unit_price_discount, 0.5)), 4) AS DECIMAL(19, 4))
           AS net_amount,
       CASE WHEN o.special_offer_id IS NULL THEN '-'
            ELSE left(replace(upper(coalesce(o.category, '') || '-' || coalesce(o.type, '')), ' ', ''), 32) END
           AS promo_code
FROM $distinct_order_lines l
LEFT JOIN special_offer o ON o.special_offer_id = l.special_offer_id
