-- Products on sale at the instant, with hierarchy names and days listed.
SELECT CAST(p.product_id AS BIGINT) AS product_id, p.product_number AS sku, p.name, p.list_price AS unit_price,
       cat.name AS category, sub.name AS subcategory,
       CAST(date_diff('day', CAST(p.sell_start_date AS DATE), CAST($as_of AS DATE)) AS INTEGER) AS days_listed,
       CASE WHEN p.sell_end_date <= $as_of THEN 1 ELSE 0 END AS discontinued_flag
FROM product p
LEFT JOIN product_subcategory sub ON sub.product_subcategory_id = p.product_subcategory_id
LEFT JOIN product_category cat ON cat.product_category_id = sub.product_category_id
WHERE (p.sell_start_date IS NULL OR p.sell_start_date <= $as_of)
  AND (p.sell_end_date IS NULL OR p.sell_end_date > $as_of)
