-- Distinct item strings per user, sorted as strings.
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS n_items
FROM interactions
GROUP BY user_id
