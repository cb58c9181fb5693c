-- Every review row paired with every product row of the same asin.
SELECT r.reviewer_id, r.asin, r.overall, p.brand
FROM reviews r
JOIN products p ON r.asin = p.asin
