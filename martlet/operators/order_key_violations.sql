-- Order ids on more than one raw header row, with their row and distinct-row counts.
SELECT CAST(r.sales_order_id AS BIGINT) AS sales_order_id, CAST(r.row_count AS BIGINT) AS row_count,
       CAST(d.distinct_rows AS BIGINT) AS distinct_rows, r.max_revision
FROM (SELECT sales_order_id, count(*) AS row_count, max(revision_number) AS max_revision
      FROM sales_order_header GROUP BY sales_order_id HAVING count(*) > 1) r
JOIN (SELECT sales_order_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM sales_order_header) GROUP BY sales_order_id) d
  ON d.sales_order_id = r.sales_order_id
