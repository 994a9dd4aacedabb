-- Order lines counted once per sales_order_detail_id (repeats are identical copies).
SELECT *
FROM sales_order_detail
QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY sales_order_id) = 1
