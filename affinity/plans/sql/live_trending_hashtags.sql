-- Five most used hashtags of the two minutes before every second second, by arrival.
WITH p AS (
  SELECT received_at, tag FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM posts WHERE TRUE) WHERE starts_with(tag, '#')
),
shown AS (
  SELECT tag, to_timestamp(CAST(floor(epoch(received_at) / 2) * 2 + 2 * k AS DOUBLE)) AS shown_at FROM p, (SELECT unnest(range(1, 61)) AS k)
),
counts AS (SELECT shown_at, tag, count(*) AS n FROM shown GROUP BY shown_at, tag)
SELECT shown_at, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY shown_at ORDER BY n DESC, tag) AS rank FROM counts
) WHERE rank <= 5
