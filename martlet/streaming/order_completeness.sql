-- Whether each order's lines add up to its subtotal, or its header or lines are missing.
WITH sums AS (
    SELECT sales_order_id, count(*) AS n, sum(line_total) AS total FROM $distinct_order_lines GROUP BY sales_order_id
)
SELECT coalesce(h.sales_order_id, s.sales_order_id) AS sales_order_id,
       CASE WHEN h.sales_order_id IS NULL THEN 'NoHeader' WHEN s.n IS NULL THEN 'NoLines'
            WHEN abs(h.sub_total - s.total) <= 0.01 THEN 'Complete' ELSE 'Mismatch' END AS state,
       coalesce(s.n, 0) AS lines_count, CAST(coalesce(s.total, 0) AS DECIMAL(38, 6)) AS lines_total, h.sub_total
FROM $current_order_headers h FULL JOIN sums s ON s.sales_order_id = h.sales_order_id
