-- Product rows whose brand is usable (not NULL, not empty, not one space).
SELECT asin, brand
FROM products
WHERE brand IS NOT NULL AND brand <> '' AND brand <> ' '
