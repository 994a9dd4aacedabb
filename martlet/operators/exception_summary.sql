-- Row count and rounded total revenue at risk of the exception grid; one row even when empty.
SELECT CAST(count(*) AS BIGINT) AS exception_rows,
       CAST(round(coalesce(sum(g.revenue_at_risk), 0), 4) AS DECIMAL(19, 4)) AS total_revenue_at_risk
FROM $order_exceptions g
