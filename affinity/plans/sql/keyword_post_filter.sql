-- Posts with a space-separated token equal to 'rento' or 'zozoen', ignoring case.
SELECT post_id, created_at, text FROM posts WHERE list_has_any(string_split(lower(text), ' '), ['rento', 'zozoen'])
