-- Customers of each first-order month who ordered again in each later month.
WITH orders AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM $current_order_headers
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM orders GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS months_later, any_value(s.cohort_customers) AS cohort_customers,
       count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.customer_id) / any_value(s.cohort_customers) AS share
FROM orders o JOIN firsts f ON f.customer_id = o.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_later
