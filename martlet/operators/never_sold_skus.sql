-- Sellable products with no online sale since the week's Sunday midnight (or in the last
-- seven days), optionally limited to a category and subcategory name.
WITH sold AS (
    SELECT DISTINCT l.product_id
    FROM $distinct_order_lines l
    JOIN $current_order_headers h ON h.sales_order_id = l.sales_order_id
    WHERE h.online_order_flag AND h.order_date < $as_of
      AND h.order_date >= CASE WHEN $rolling_7 THEN $as_of - INTERVAL 7 DAY
                               ELSE CAST(CAST($as_of AS DATE) - CAST(dayofweek($as_of) AS INTEGER) AS TIMESTAMP) END
)
SELECT s.product_id, s.sku, s.name, s.unit_price, s.discontinued_flag, s.days_listed, true AS zero_sales_flag
FROM $sellable_products s
WHERE s.product_id NOT IN (SELECT product_id FROM sold)
  AND ($category IS NULL OR lower(rtrim(s.category)) = lower(rtrim($category)))
  AND ($subcategory IS NULL OR lower(rtrim(s.subcategory)) = lower(rtrim($subcategory)))
