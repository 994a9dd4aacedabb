-- Staged order facts of every day of the range (half-open days), as one uninterrupted run
-- would leave them.
SELECT * FROM $stage_orders
