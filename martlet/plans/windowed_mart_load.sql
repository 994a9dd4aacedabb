-- Rows written per staging table by one windowed load.
SELECT 'stage_customers' AS stage_name, (SELECT count(*) FROM $stage_customers) AS rows_written
UNION ALL SELECT 'stage_products', (SELECT count(*) FROM $stage_products)
UNION ALL SELECT 'stage_lines', (SELECT count(*) FROM $stage_lines)
UNION ALL SELECT 'stage_orders', (SELECT count(*) FROM $stage_orders)
