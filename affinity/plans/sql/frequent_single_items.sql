-- Items with at least `support` distinct users; support is 2% of the user baskets, at least 2.
WITH s AS (SELECT greatest(2, CAST(ceil(0.02 * count(DISTINCT user_id)) AS BIGINT)) AS support FROM interactions)
SELECT item_id, count(DISTINCT user_id) AS support
FROM interactions
GROUP BY item_id
HAVING count(DISTINCT user_id) >= (SELECT support FROM s)
