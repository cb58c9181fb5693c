-- Precision and recall of the min-hash pairs against exact Jaccard pairs at 0.5.
WITH u AS (SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS x FROM (SELECT DISTINCT user_id FROM ratings)),
m AS (SELECT count(*) AS m FROM u),
mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
sig AS (
  SELECT mem.item_id, min((3 * u.x + 13) % m.m) AS h1, min((7 * u.x + 11) % m.m) AS h2
  FROM mem JOIN u USING (user_id), m
  GROUP BY mem.item_id
),
sz AS (SELECT item_id, count(*) AS n FROM mem GROUP BY item_id),
sh AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared
  FROM mem a JOIN mem b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2
),
jac AS (
  SELECT sh.item_a, sh.item_b, sh.n_shared, x.n + y.n - sh.n_shared AS n_union,
         sh.n_shared / (x.n + y.n - sh.n_shared) AS similarity
  FROM sh JOIN sz x ON x.item_id = sh.item_a JOIN sz y ON y.item_id = sh.item_b
),
found AS (
  SELECT j.item_a, j.item_b FROM jac j JOIN sig a ON a.item_id = j.item_a JOIN sig b ON b.item_id = j.item_b
  WHERE (a.h1 = b.h1 OR a.h2 = b.h2) AND j.similarity >= 0.5
),
truth AS (SELECT item_a, item_b FROM jac WHERE similarity >= 0.5),
c AS (
  SELECT (SELECT count(*) FROM found JOIN truth USING (item_a, item_b)) AS tp,
         (SELECT count(*) FROM found) AS nf,
         (SELECT count(*) FROM truth) AS nt
)
SELECT tp, nf - tp AS fp, nt - tp AS fn,
       CASE WHEN nf > 0 THEN tp / nf END AS precision,
       CASE WHEN nt > 0 THEN tp / nt END AS recall
FROM c
