-- Pearson correlation of every co-rating item pair, centred on the co-rated means; 0 when undefined.
WITH cur AS (
  SELECT user_id, item_id, rating
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
  )
  WHERE rn = 1
),
train AS (
  SELECT c.* FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM holdout h WHERE h.user_id = c.user_id AND h.item_id = c.item_id)
),
targets AS (SELECT user_id, item_id, max(rating) AS rating FROM holdout GROUP BY user_id, item_id),
j AS (
  SELECT a.item_id AS a, b.item_id AS b, a.rating AS x, b.rating AS y
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id < b.item_id
),
m AS (SELECT a, b, avg(x) AS mx, avg(y) AS my, count(*) AS n FROM j GROUP BY a, b),
d AS (
  SELECT j.a, j.b, m.n, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
  FROM j JOIN m USING (a, b) GROUP BY j.a, j.b, m.n
)
SELECT a AS item_a, b AS item_b, n AS n_common,
       CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END AS weight
FROM d
