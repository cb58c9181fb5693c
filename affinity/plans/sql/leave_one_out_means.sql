-- Each training rating with the user's mean over their other training items.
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
SELECT user_id, item_id, rating,
       CASE WHEN count(*) OVER (PARTITION BY user_id) > 1
            THEN (sum(rating) OVER (PARTITION BY user_id) - rating) / (count(*) OVER (PARTITION BY user_id) - 1)
       END AS loo_mean
FROM train
