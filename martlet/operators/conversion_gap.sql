-- Named customers with no online order in the days before the instant.
SELECT pr.customer_id, pr.customer_name, pr.region, ls.last_seen_date, 'No' AS has_order_flag, pr.segment
FROM $customer_profile pr
JOIN $customer_last_seen ls ON ls.customer_id = pr.customer_id
WHERE pr.customer_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM $current_order_headers h
                  WHERE h.customer_id = pr.customer_id AND h.online_order_flag
                    AND h.order_date >= $as_of - to_days($days) AND h.order_date < $as_of)
