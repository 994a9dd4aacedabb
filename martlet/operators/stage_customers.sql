-- Every customer with a 0/1 flag for ordering in the window and channel.
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.person_id, c.store_id, c.territory_id, c.account_number,
       CASE WHEN EXISTS (SELECT 1 FROM $load_window_orders w WHERE w.customer_id = c.customer_id)
            THEN 1 ELSE 0 END AS awd_flag
FROM sales_customer c
