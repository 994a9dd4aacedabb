-- An existing order table (orders before a cut-off) upserted with the order facts of a window.
WITH e AS (SELECT * FROM $load_orders WHERE order_date < $merge_existing_before),
b AS (SELECT * FROM $load_orders WHERE order_date >= $merge_start AND order_date < $merge_end)
SELECT * FROM e WHERE sales_order_id NOT IN (SELECT sales_order_id FROM b)
UNION ALL
SELECT b.* REPLACE (coalesce(e.created_at, $merge_loaded_at) AS created_at, $merge_loaded_at AS updated_at)
FROM b LEFT JOIN e ON e.sales_order_id = b.sales_order_id
