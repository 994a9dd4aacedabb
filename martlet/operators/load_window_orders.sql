-- Current headers of the date window and channel. The window is closed at the end date's
-- midnight (only midnight of the last day counts), or half-open when the end is exclusive.
SELECT *
FROM $current_order_headers
WHERE order_date >= CAST($load_start AS TIMESTAMP)
  AND CASE WHEN $load_end_inclusive THEN order_date <= CAST($load_end AS TIMESTAMP)
           ELSE order_date < CAST($load_end AS TIMESTAMP) END
  AND ($online IS NULL OR online_order_flag = $online)
