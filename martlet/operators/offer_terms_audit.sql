-- Order lines against the terms of their special offer, one branch per rule.
WITH lines AS (
    SELECT l.sales_order_detail_id, l.sales_order_id, l.special_offer_id, l.order_qty, l.unit_price_discount, h.order_date,
           CAST(l.order_qty * l.unit_price * l.unit_price_discount AS DECIMAL(38, 8)) AS discount_given
    FROM $distinct_order_lines l LEFT JOIN $current_order_headers h ON h.sales_order_id = l.sales_order_id
), broken AS (
    SELECT 'unknown_offer' AS rule, l.* FROM lines l WHERE l.special_offer_id NOT IN (SELECT special_offer_id FROM special_offer)
    UNION ALL
    SELECT 'dates', l.* FROM lines l JOIN special_offer o USING (special_offer_id) WHERE l.order_date < o.start_date OR l.order_date >= o.end_date
    UNION ALL
    SELECT 'quantity', l.* FROM lines l JOIN special_offer o USING (special_offer_id) WHERE l.order_qty < o.min_qty OR l.order_qty > o.max_qty
    UNION ALL
    SELECT 'rate', l.* FROM lines l JOIN special_offer o USING (special_offer_id) WHERE l.unit_price_discount <> o.discount_pct
)
SELECT CAST(sales_order_detail_id AS BIGINT) AS sales_order_detail_id, rule, CAST(sales_order_id AS BIGINT) AS sales_order_id, special_offer_id, discount_given FROM broken
