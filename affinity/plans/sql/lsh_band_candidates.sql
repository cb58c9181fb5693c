-- Item pairs whose first or second min-hash value agrees.
WITH u AS (SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS x FROM (SELECT DISTINCT user_id FROM ratings)),
m AS (SELECT count(*) AS m FROM u),
mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
sig AS (
  SELECT mem.item_id, min((3 * u.x + 13) % m.m) AS h1, min((7 * u.x + 11) % m.m) AS h2
  FROM mem JOIN u USING (user_id), m
  GROUP BY mem.item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       CAST(CASE WHEN a.h1 = b.h1 THEN 1 ELSE 2 END AS INTEGER) AS band_match
FROM sig a JOIN sig b ON a.item_id < b.item_id AND (a.h1 = b.h1 OR a.h2 = b.h2)
