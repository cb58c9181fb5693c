-- Product pairs with reviewer-set Jaccard of at least 0.5.
WITH mem AS (SELECT DISTINCT asin, reviewer_id FROM reviews),
sz AS (SELECT asin, count(*) AS n FROM mem GROUP BY asin),
sh AS (
  SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_shared
  FROM mem a JOIN mem b ON a.reviewer_id = b.reviewer_id AND a.asin < b.asin
  GROUP BY 1, 2
)
SELECT sh.asin_a, sh.asin_b, sh.n_shared, sh.n_shared / (x.n + y.n - sh.n_shared) AS similarity
FROM sh JOIN sz x ON x.asin = sh.asin_a JOIN sz y ON y.asin = sh.asin_b
WHERE sh.n_shared / (x.n + y.n - sh.n_shared) >= 0.5
