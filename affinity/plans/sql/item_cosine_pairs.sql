-- All item pairs with binary cosine of at least 0.5.
WITH mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
sz AS (SELECT item_id, count(*) AS n FROM mem GROUP BY item_id),
sh AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared
  FROM mem a JOIN mem b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2
)
SELECT sh.item_a, sh.item_b, sh.n_shared, sh.n_shared / sqrt(x.n * y.n) AS similarity
FROM sh JOIN sz x ON x.item_id = sh.item_a JOIN sz y ON y.item_id = sh.item_b
WHERE sh.n_shared / sqrt(x.n * y.n) >= 0.5
