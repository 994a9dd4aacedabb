-- Per order: amount-weighted promo rate, rounded exactly in integer arithmetic, and net total.
-- n and d are the two sums in units of 1e-7 and 1e-4, so the rate in thousandths is n / d.
WITH sums AS (
    SELECT sales_order_id,
           sum(CAST(gross_amount * 10000 AS HUGEINT) * CAST(disc_rate_capped * 1000 AS HUGEINT)) AS n,
           sum(CAST(gross_amount * 10000 AS HUGEINT)) AS d,
           sum(net_amount) AS net_total
    FROM $line_facts
    GROUP BY sales_order_id
)
SELECT sales_order_id,
       CAST(CASE WHEN n = 0 OR d = 0 THEN 0
                 WHEN (n > 0) = (d > 0) AND abs(n) > 500 * abs(d) THEN 0.5
                 ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(18, 0))
                      * CAST(0.001 AS DECIMAL(4, 3)) END AS DECIMAL(4, 3)) AS promo_rate,
       CAST(net_total AS DECIMAL(19, 4)) AS net_total
FROM sums
