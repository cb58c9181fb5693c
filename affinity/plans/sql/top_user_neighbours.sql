-- Up to seven non-zero Pearson neighbours per target who rated the item, by |w| then higher id.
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
ustat AS (SELECT user_id, count(*) AS n, sum(rating) AS s, avg(rating) AS mean FROM train GROUP BY user_id),
cand AS (
  SELECT t.user_id, t.item_id, tr.user_id AS v, tr.rating AS r_vi,
         CASE WHEN us.n > 1 THEN (us.s - tr.rating) / (us.n - 1) END AS loo
  FROM targets t JOIN train tr ON tr.item_id = t.item_id AND tr.user_id <> t.user_id
  JOIN ustat us ON us.user_id = tr.user_id
),
need AS (SELECT DISTINCT user_id AS a, v AS b FROM cand),
j AS (
  SELECT need.a, need.b, x.rating AS x, y.rating AS y
  FROM need JOIN train x ON x.user_id = need.a JOIN train y ON y.user_id = need.b AND y.item_id = x.item_id
),
m AS (SELECT a, b, avg(x) AS mx, avg(y) AS my FROM j GROUP BY a, b),
w AS (
  SELECT j.a, j.b,
         CASE WHEN sum((x - mx) * (x - mx)) * sum((y - my) * (y - my)) > 0
              THEN sum((x - mx) * (y - my)) / sqrt(sum((x - mx) * (x - mx)) * sum((y - my) * (y - my))) ELSE 0.0 END AS weight
  FROM j JOIN m USING (a, b) GROUP BY j.a, j.b
),
ranked AS (
  SELECT c.*, w.weight,
         row_number() OVER (PARTITION BY c.user_id, c.item_id ORDER BY round(abs(w.weight), 9) DESC, c.v DESC) AS rank
  FROM cand c JOIN w ON w.a = c.user_id AND w.b = c.v
  WHERE w.weight <> 0
),
top AS (SELECT * FROM ranked WHERE rank <= 7)
SELECT user_id, item_id, CAST(rank AS INTEGER) AS rank, v AS neighbour_id, weight, r_vi AS neighbour_rating FROM top
