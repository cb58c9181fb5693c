-- Distinct visitor strings per item, sorted as strings.
SELECT item_id, list_sort(list(DISTINCT user_id)) AS users, CAST(count(DISTINCT user_id) AS INTEGER) AS n_users
FROM interactions
GROUP BY item_id
