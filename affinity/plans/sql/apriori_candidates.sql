-- Frequent pairs extended by any other item that occurs in some frequent pair.
WITH s AS (SELECT greatest(2, CAST(ceil(0.02 * count(DISTINCT user_id)) AS BIGINT)) AS support FROM interactions),
b AS (SELECT DISTINCT user_id, item_id FROM interactions),
p AS (
  SELECT x.item_id AS a, y.item_id AS b
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY 1, 2
  HAVING count(*) >= (SELECT support FROM s)
),
i AS (SELECT a AS item FROM p UNION SELECT b FROM p)
SELECT DISTINCT list_sort([p.a, p.b, i.item]) AS items
FROM p, i
WHERE i.item <> p.a AND i.item <> p.b
