-- Each item's ten most Jaccard-similar items, ties by smaller neighbour.
WITH mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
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
both_ways AS (
  SELECT item_a AS item_id, item_b AS neighbour_id, similarity FROM jac
  UNION ALL
  SELECT item_b, item_a, similarity FROM jac
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id) AS rank
  FROM both_ways
) WHERE rank <= 10
