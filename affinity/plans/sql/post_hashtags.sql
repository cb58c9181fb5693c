-- Every space-separated token starting with '#', one row per occurrence.
SELECT post_id, created_at, tag
FROM (SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tag FROM posts)
WHERE starts_with(tag, '#')
