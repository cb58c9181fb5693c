-- Dense 0-based ranks of distinct user and item IDs.
SELECT 'user' AS kind, user_id AS id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'item' AS kind, item_id AS id, CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT item_id FROM ratings)
