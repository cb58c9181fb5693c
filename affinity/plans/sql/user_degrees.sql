-- Sorted neighbour list and degree of every user in the co-rating graph.
WITH mem AS (SELECT DISTINCT user_id, item_id FROM ratings),
edges AS (
  SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_common
  FROM mem a JOIN mem b ON a.item_id = b.item_id AND a.user_id < b.user_id
  GROUP BY 1, 2
  HAVING count(*) >= 7
),
d AS (SELECT src AS u, dst AS v FROM edges UNION ALL SELECT dst, src FROM edges)
SELECT u AS vertex, count(*) AS degree, list_sort(list(v)) AS neighbours FROM d GROUP BY u
