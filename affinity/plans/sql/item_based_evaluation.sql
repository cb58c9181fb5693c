-- Five-bucket absolute error histogram and RMSE of the item-neighbourhood predictions.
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
u AS (SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS x FROM (SELECT DISTINCT user_id FROM ratings)),
mm AS (SELECT count(*) AS m FROM u),
mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
sig AS (
  SELECT mem.item_id, min((3 * u.x + 13) % mm.m) AS h1, min((7 * u.x + 11) % mm.m) AS h2
  FROM mem JOIN u USING (user_id), mm GROUP BY mem.item_id
),
sz AS (SELECT item_id, count(*) AS n FROM mem GROUP BY item_id),
sh AS (
  SELECT a.item_id AS a, b.item_id AS b, count(*) AS n_shared
  FROM mem a JOIN mem b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2
),
simpairs AS (
  SELECT sh.a, sh.b FROM sh JOIN sz x ON x.item_id = sh.a JOIN sz y ON y.item_id = sh.b
  JOIN sig s1 ON s1.item_id = sh.a JOIN sig s2 ON s2.item_id = sh.b
  WHERE sh.n_shared / (x.n + y.n - sh.n_shared) >= 0.5 AND (s1.h1 = s2.h1 OR s1.h2 = s2.h2)
),
partners AS (SELECT a AS i, b AS j FROM simpairs UNION SELECT b, a FROM simpairs),
terms AS (
  SELECT t.user_id, t.item_id, p.j, tr.rating AS r_uj
  FROM targets t JOIN partners p ON p.i = t.item_id JOIN train tr ON tr.user_id = t.user_id AND tr.item_id = p.j
),
need AS (SELECT DISTINCT item_id AS a, j AS b FROM terms),
jj AS (
  SELECT need.a, need.b, x.rating AS x, y.rating AS y
  FROM need JOIN train x ON x.item_id = need.a JOIN train y ON y.item_id = need.b AND y.user_id = x.user_id
),
m AS (SELECT a, b, avg(x) AS mx, avg(y) AS my FROM jj GROUP BY a, b),
w AS (
  SELECT jj.a, jj.b,
         CASE WHEN sum((x - mx) * (x - mx)) * sum((y - my) * (y - my)) > 0
              THEN sum((x - mx) * (y - my)) / sqrt(sum((x - mx) * (x - mx)) * sum((y - my) * (y - my))) ELSE 0.0 END AS weight
  FROM jj JOIN m USING (a, b) GROUP BY jj.a, jj.b
),
raw AS (
  SELECT terms.user_id, terms.item_id,
         CASE WHEN sum(abs(coalesce(w.weight, 0))) <> 0
              THEN sum(coalesce(w.weight, 0) * r_uj) / sum(abs(coalesce(w.weight, 0))) END AS raw
  FROM terms LEFT JOIN w ON w.a = terms.item_id AND w.b = terms.j
  GROUP BY terms.user_id, terms.item_id
),
g AS (SELECT avg(rating) AS g FROM train),
imean AS (SELECT item_id, avg(rating) AS mean FROM train GROUP BY item_id),
pred AS (
  SELECT t.user_id, t.item_id, t.rating,
         CASE WHEN raw.raw IS NULL THEN coalesce(im.mean, (SELECT g FROM g))
              ELSE least(greatest(raw.raw, 1.0), 5.0) END AS prediction
  FROM targets t LEFT JOIN raw USING (user_id, item_id) LEFT JOIN imean im ON im.item_id = t.item_id
),
hist AS (
  SELECT b.bucket, count(p.e) AS n
  FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(5)) b
  LEFT JOIN (SELECT abs(prediction - rating) AS e FROM pred WHERE prediction IS NOT NULL) p
    ON CAST(least(floor(p.e), 4) AS INTEGER) = b.bucket
  GROUP BY b.bucket
)
SELECT bucket, n, (SELECT sqrt(avg((prediction - rating) * (prediction - rating))) FROM pred WHERE prediction IS NOT NULL) AS rmse
FROM hist
