-- Five most used hashtags per sliding window among posts mentioning 'Rento' or 'zozoen' (any case).
WITH p AS (
  SELECT created_at, tag
  FROM (SELECT created_at, unnest(string_split(text, ' ')) AS tag FROM posts WHERE list_has_any(string_split(lower(text), ' '), ['rento', 'zozoen']))
  WHERE starts_with(tag, '#')
),
wins AS (
  SELECT p.*, to_timestamp(CAST(floor(epoch(created_at) / 2) * 2 - 2 * k AS DOUBLE)) AS window_start
  FROM p, (SELECT unnest(range(0, 60)) AS k)
),
counts AS (SELECT window_start, tag, count(*) AS n FROM wins GROUP BY window_start, tag)
SELECT window_start, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM counts
) WHERE rank <= 5
