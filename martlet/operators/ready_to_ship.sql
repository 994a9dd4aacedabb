-- Orders of the window whose valid lines add up to the header subtotal, with optional
-- region, promo and minimum-age filters.
WITH hdr AS (SELECT * FROM $current_order_headers),
valid AS (SELECT * FROM $valid_line_totals),
codes AS (SELECT * FROM $line_promo_codes),
listed AS (
    SELECT h.sales_order_id, h.order_date, h.customer_id, h.total_due, v.lines_count,
           coalesce(s.name, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '')) AS customer_name,
           t.name AS region,
           CAST(date_diff('hour', h.order_date, $as_of) AS INTEGER) AS priority_score
    FROM hdr h
    JOIN valid v ON v.sales_order_id = h.sales_order_id
    JOIN sales_customer c ON c.customer_id = h.customer_id
    LEFT JOIN person p ON p.business_entity_id = c.person_id
    LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
    LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
    WHERE abs(h.sub_total - v.lines_subtotal) <= 0.01
      AND CASE WHEN $last_24h
               THEN h.order_date >= $as_of - INTERVAL 24 HOUR AND h.order_date < $as_of
               ELSE h.order_date >= CAST(CAST($as_of AS DATE) AS TIMESTAMP)
                    AND h.order_date < CAST(CAST($as_of AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY END
)
SELECT CAST(x.sales_order_id AS BIGINT) AS order_id, x.order_date AS order_date_time,
       CAST(x.customer_id AS BIGINT) AS customer_id, x.customer_name, x.region,
       CAST(x.lines_count AS INTEGER) AS lines_count, x.total_due, 'No' AS exceptions_flag, x.priority_score,
       (SELECT string_agg(DISTINCT k.promo_code, ',' ORDER BY k.promo_code)
        FROM codes k WHERE k.sales_order_id = x.sales_order_id) AS promo_codes
FROM listed x
WHERE ($region IS NULL OR lower(rtrim(x.region)) = lower(rtrim($region)))
  AND ($priority_threshold IS NULL OR x.priority_score >= $priority_threshold)
  AND ($promo IS NULL OR EXISTS (SELECT 1 FROM codes k WHERE k.sales_order_id = x.sales_order_id
                                 AND k.promo_code ILIKE '%' || $promo || '%'))
