-- User pairs sharing at least seven distinct rated items.
WITH mem AS (SELECT DISTINCT user_id, item_id FROM ratings),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_common
  FROM mem a JOIN mem b ON a.item_id = b.item_id AND a.user_id < b.user_id
  GROUP BY 1, 2
  HAVING count(*) >= 7
)
SELECT src, dst, n_common FROM edges
