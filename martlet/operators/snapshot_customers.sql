-- The customer source as it is.
SELECT * FROM sales_customer
