-- Current rating per pair, minus every held-out pair.
WITH cur AS (
  SELECT user_id, item_id, rating
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
  )
  WHERE rn = 1
)
SELECT c.user_id, c.item_id, c.rating
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM holdout h WHERE h.user_id = c.user_id AND h.item_id = c.item_id)
