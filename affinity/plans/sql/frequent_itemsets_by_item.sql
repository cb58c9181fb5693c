-- All itemsets contained in at least `support` baskets (2% of the baskets, at least 2), grown level by level.
WITH RECURSIVE
s AS (SELECT greatest(2, CAST(ceil(0.02 * count(DISTINCT item_id)) AS BIGINT)) AS support FROM interactions),
b AS (SELECT item_id AS bid, list(DISTINCT user_id) AS items FROM interactions GROUP BY item_id),
r AS (SELECT DISTINCT item_id AS bid, user_id AS item FROM interactions),
f1 AS (SELECT item FROM r GROUP BY item HAVING count(*) >= (SELECT support FROM s)),
sets(items) AS (
  SELECT [item] FROM f1
  UNION ALL
  SELECT ext.items FROM (
    SELECT list_append(sets.items, f1.item) AS items
    FROM sets JOIN f1 ON f1.item > sets.items[-1]
  ) ext
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, ext.items)) >= (SELECT support FROM s)
)
SELECT items, CAST(len(items) AS INTEGER) AS size,
       (SELECT count(*) FROM b WHERE list_has_all(b.items, sets.items)) AS support
FROM sets
