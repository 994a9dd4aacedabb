-- Per product, the products most often in the same order, with confidence and lift.
WITH baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM $distinct_order_lines
    WHERE order_qty > 0 AND unit_price > 0 AND product_id IN (SELECT product_id FROM product)
), held AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON b.sales_order_id = a.sales_order_id AND b.product_id <> a.product_id
    GROUP BY ALL
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS position FROM pairs
)
SELECT p.product_id, p.position, p.companion_id, p.orders_together, p.orders_together / a.n AS confidence,
       (p.orders_together / a.n) / (b.n / (SELECT count(DISTINCT sales_order_id) FROM baskets)) AS lift
FROM placed p JOIN held a ON a.product_id = p.product_id JOIN held b ON b.product_id = p.companion_id
WHERE p.position <= $companions
