-- Every pair of frequent single items with its exact basket count (zero allowed).
WITH s AS (SELECT greatest(2, CAST(ceil(0.02 * count(DISTINCT user_id)) AS BIGINT)) AS support FROM interactions),
b AS (SELECT DISTINCT user_id, item_id FROM interactions),
f AS (SELECT item_id FROM b GROUP BY item_id HAVING count(*) >= (SELECT support FROM s)),
c AS (SELECT x.item_id AS item_a, y.item_id AS item_b FROM f x JOIN f y ON x.item_id < y.item_id),
n AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS support
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY 1, 2
)
SELECT c.item_a, c.item_b, coalesce(n.support, 0) AS support
FROM c LEFT JOIN n USING (item_a, item_b)
