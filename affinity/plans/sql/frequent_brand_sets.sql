-- Brand sets reviewed by at least `support` reviewers (2% of reviewers with a brand basket, at least 2).
WITH RECURSIVE
r AS (
  SELECT DISTINCT v.reviewer_id AS bid, p.brand AS item
  FROM reviews v JOIN products p ON v.asin = p.asin
  WHERE p.brand IS NOT NULL AND p.brand <> '' AND p.brand <> ' '
),
s AS (SELECT greatest(2, CAST(ceil(0.02 * count(DISTINCT bid)) AS BIGINT)) AS support FROM r),
b AS (SELECT bid, list(item) AS items FROM r GROUP BY bid),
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
