-- Mean overall rating per asin over all review rows.
SELECT asin, avg(overall) AS rating_avg
FROM reviews
GROUP BY asin
