-- The NoLines rows of the 48-hour exception grid.
SELECT * FROM $order_exceptions g WHERE g.exception_type = 'NoLines' ORDER BY g.order_id
