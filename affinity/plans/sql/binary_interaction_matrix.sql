-- Distinct rated pairs.
SELECT DISTINCT user_id, item_id FROM ratings
