-- Occurrences of each hashtag per 120-second window sliding by 2 seconds.
WITH p AS (
  SELECT created_at, tag
  FROM (SELECT created_at, unnest(string_split(text, ' ')) AS tag FROM posts WHERE TRUE)
  WHERE starts_with(tag, '#')
),
wins AS (
  SELECT p.*, to_timestamp(CAST(floor(epoch(created_at) / 2) * 2 - 2 * k AS DOUBLE)) AS window_start
  FROM p, (SELECT unnest(range(0, 60)) AS k)
),
counts AS (SELECT window_start, tag, count(*) AS n FROM wins GROUP BY window_start, tag)
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, tag, n FROM counts
