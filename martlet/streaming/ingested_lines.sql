-- The good lines an ingest ends with: one row per distinct line id that breaks no line rule.
SELECT *
FROM $distinct_order_lines l
WHERE l.order_qty > 0 AND l.unit_price >= 0.01 AND l.unit_price_discount BETWEEN 0 AND 0.5
  AND EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = l.sales_order_id)
  AND EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id)
