-- Every product with its category id, discontinued and eligibility flags at the instant.
SELECT CAST(p.product_id AS BIGINT) AS product_id, p.name, p.product_number, p.color, p.standard_cost, p.list_price,
       p.size, p.weight, sub.product_category_id AS category_id, p.product_subcategory_id AS subcategory_id,
       CASE WHEN p.sell_end_date <= $as_of THEN 1 ELSE 0 END AS discontinued_flag,
       CASE WHEN p.sell_end_date <= $as_of THEN 0 ELSE 1 END AS awd_eligible
FROM product p
LEFT JOIN product_subcategory sub ON sub.product_subcategory_id = p.product_subcategory_id
