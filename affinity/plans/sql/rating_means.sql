-- Training mean and count per user and per item.
WITH cur AS (
  SELECT user_id, item_id, rating
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
  )
  WHERE rn = 1
),
train AS (
  SELECT c.* FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM holdout h WHERE h.user_id = c.user_id AND h.item_id = c.item_id)
)
SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY item_id
