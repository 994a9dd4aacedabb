-- The product source as it is.
SELECT * FROM product
