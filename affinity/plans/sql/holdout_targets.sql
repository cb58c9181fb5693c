-- Distinct held-out pairs with their greatest rating and whether user and item occur in training.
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
SELECT t.user_id, t.item_id, t.rating,
       EXISTS (SELECT 1 FROM train x WHERE x.user_id = t.user_id) AS user_known,
       EXISTS (SELECT 1 FROM train x WHERE x.item_id = t.item_id) AS item_known
FROM (SELECT user_id, item_id, max(rating) AS rating FROM holdout GROUP BY user_id, item_id) t
