-- Mean overall rating per brand over reviews joined to usable product rows.
SELECT p.brand, avg(r.overall) AS rating_avg
FROM reviews r
JOIN products p ON r.asin = p.asin
WHERE p.brand IS NOT NULL AND p.brand <> '' AND p.brand <> ' '
GROUP BY p.brand
