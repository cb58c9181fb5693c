-- Distinct users, items and pairs.
SELECT count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS n_pairs
FROM ratings
