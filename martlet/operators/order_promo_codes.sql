-- Per order, its distinct short promo codes sorted in binary order and comma-joined.
SELECT CAST(sales_order_id AS BIGINT) AS sales_order_id,
       string_agg(DISTINCT promo_code, ',' ORDER BY promo_code) AS promo_codes
FROM $line_promo_codes
GROUP BY sales_order_id
