-- The mart line fact: lines numbered before filtering, kept when order and product are loaded;
-- the amount uses the rounded capped rate.
WITH numbered AS (
    SELECT l.*, CAST(row_number() OVER (PARTITION BY l.sales_order_id ORDER BY l.sales_order_detail_id) AS INTEGER)
               AS line_number,
           CAST(round(least(l.unit_price_discount, 0.5), 3) AS DECIMAL(4, 3)) AS discount_rate
    FROM $distinct_order_lines l
)
SELECT CAST(n.sales_order_id AS BIGINT) AS sales_order_id, n.line_number, CAST(n.product_id AS BIGINT) AS product_id,
       n.order_qty AS quantity, n.unit_price, n.discount_rate, f.promo_code,
       CAST(n.order_qty * n.unit_price * (1 - n.discount_rate) AS DECIMAL(38, 7)) AS line_amount,
       $loaded_at AS created_at, $loaded_at AS updated_at
FROM numbered n
JOIN $line_facts f ON f.sales_order_detail_id = n.sales_order_detail_id
WHERE n.sales_order_id IN (SELECT sales_order_id FROM $load_orders)
  AND n.product_id IN (SELECT product_id FROM product)
