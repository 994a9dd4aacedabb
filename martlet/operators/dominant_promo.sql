-- Per order, the long promo code with the largest gross amount; ties to the smallest code.
SELECT sales_order_id, promo_code, CAST(s AS DECIMAL(19, 4)) AS gross_amount
FROM (SELECT sales_order_id, promo_code, sum(gross_amount) AS s FROM $line_facts GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY s DESC, promo_code) = 1
