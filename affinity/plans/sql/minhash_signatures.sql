-- Two min-hash values per item over dense rater indices.
WITH u AS (SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS x FROM (SELECT DISTINCT user_id FROM ratings)),
m AS (SELECT count(*) AS m FROM u),
mem AS (SELECT DISTINCT item_id, user_id FROM ratings),
sig AS (
  SELECT mem.item_id, min((3 * u.x + 13) % m.m) AS h1, min((7 * u.x + 11) % m.m) AS h2
  FROM mem JOIN u USING (user_id), m
  GROUP BY mem.item_id
)
SELECT item_id, h1, h2 FROM sig
