-- Review rows per whole star 1..5, unrated rows and total, per asin.
SELECT asin,
       count(*) FILTER (WHERE overall = 1.0) AS n_1,
       count(*) FILTER (WHERE overall = 2.0) AS n_2,
       count(*) FILTER (WHERE overall = 3.0) AS n_3,
       count(*) FILTER (WHERE overall = 4.0) AS n_4,
       count(*) FILTER (WHERE overall = 5.0) AS n_5,
       count(*) FILTER (WHERE overall IS NULL) AS n_unrated,
       count(*) AS n_reviews
FROM reviews
GROUP BY asin
