-- One row per order fact and broken order rule; only a FALSE check breaks, except that a
-- missing total is required.
WITH o AS (SELECT * FROM $load_orders)
SELECT sales_order_id, 'pk' AS rule FROM o GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL SELECT sales_order_id, 'customer_fk' FROM o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_customer c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT sales_order_id, 'promo_rate_range' FROM o WHERE promo_rate < 0 OR promo_rate > 0.5
UNION ALL SELECT sales_order_id, 'channel' FROM o WHERE channel NOT IN ('AWD', 'B2B')
UNION ALL SELECT sales_order_id, 'status' FROM o WHERE status NOT BETWEEN 1 AND 5
UNION ALL SELECT sales_order_id, 'tax_region_length' FROM o WHERE length(rtrim(tax_region)) NOT BETWEEN 2 AND 4
UNION ALL SELECT sales_order_id, 'amounts' FROM o WHERE sub_total < 0 OR tax_amt < 0 OR freight < 0 OR total_due < 0
UNION ALL SELECT sales_order_id, 'total_required' FROM o WHERE total_due IS NULL
UNION ALL SELECT sales_order_id, 'audit_times' FROM o WHERE updated_at < created_at
