-- Total UTF-16 length, count and mean length per 120-second window sliding by 2 seconds.
WITH p AS (
  SELECT created_at,
         length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS len
  FROM posts
),
wins AS (
  SELECT p.*, to_timestamp(CAST(floor(epoch(created_at) / 2) * 2 - 2 * k AS DOUBLE)) AS window_start
  FROM p, (SELECT unnest(range(0, 60)) AS k)
)
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end,
       CAST(sum(len) AS BIGINT) AS total_length, count(*) AS n_posts, sum(len) / count(*) AS mean_length
FROM wins GROUP BY window_start
