-- Ten best-rated products of every category, with at least five ratings each.
WITH rated AS (
  SELECT asin, avg(overall) AS rating_avg, count(overall) AS n_ratings FROM reviews GROUP BY asin HAVING count(overall) >= 5
),
listed AS (SELECT DISTINCT category, asin FROM (SELECT unnest(categories) AS category, asin FROM products) WHERE category IS NOT NULL)
SELECT category, CAST(rank AS INTEGER) AS rank, asin, rating_avg, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY rating_avg DESC, n_ratings DESC, asin) AS rank FROM listed JOIN rated USING (asin)
) WHERE rank <= 10
