-- Smallest reachable user per user in the co-rating graph.
WITH RECURSIVE mem AS (SELECT DISTINCT user_id, item_id FROM ratings),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst
  FROM mem a JOIN mem b ON a.item_id = b.item_id AND a.user_id < b.user_id
  GROUP BY 1, 2
  HAVING count(*) >= 7
),
d AS (SELECT src AS u, dst AS v FROM edges UNION ALL SELECT dst, src FROM edges),
reach(vertex, other) AS (
  SELECT DISTINCT u, u FROM d
  UNION
  SELECT reach.vertex, d.v FROM reach JOIN d ON d.u = reach.other
)
SELECT vertex, min(other) AS component FROM reach GROUP BY vertex
