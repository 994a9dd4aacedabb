-- One row per line fact row and broken line rule; a NULL tested value passes.
WITH l AS (SELECT * FROM $line_input),
keyed AS (SELECT *, count(*) OVER (PARTITION BY sales_order_id, line_number) AS key_rows FROM l)
SELECT sales_order_id, line_number, 'pk' AS rule FROM keyed WHERE key_rows > 1
UNION ALL SELECT sales_order_id, line_number, 'order_fk' FROM l
    WHERE sales_order_id IS NOT NULL AND sales_order_id NOT IN (SELECT sales_order_id FROM $order_input)
UNION ALL SELECT sales_order_id, line_number, 'product_fk' FROM l
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
UNION ALL SELECT sales_order_id, line_number, 'quantity' FROM l WHERE quantity <= 0
UNION ALL SELECT sales_order_id, line_number, 'unit_price' FROM l WHERE unit_price < 0.01
UNION ALL SELECT sales_order_id, line_number, 'discount_rate' FROM l WHERE discount_rate < 0 OR discount_rate > 0.5
UNION ALL SELECT sales_order_id, line_number, 'line_number' FROM l WHERE line_number < 1
UNION ALL SELECT sales_order_id, line_number, 'line_amount' FROM l WHERE line_amount < 0
UNION ALL SELECT sales_order_id, line_number, 'promo_code_space' FROM l WHERE promo_code LIKE '% %'
UNION ALL SELECT sales_order_id, line_number, 'audit_times' FROM l WHERE updated_at < created_at
