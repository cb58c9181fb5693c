-- Latest rating per pair: greatest ts, then greatest rating.
SELECT user_id, item_id, rating, ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings
)
WHERE rn = 1
