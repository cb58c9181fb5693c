-- Five tags of each day whose use rose most above their mean over the seven days before.
WITH archive AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, created_at, user_id, lang NULLS FIRST, text) AS copy FROM posts) WHERE copy = 1
),
uses AS (
  SELECT day, tag, count(*) AS n
  FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(string_split(text, ' ')) AS tag FROM archive)
  WHERE starts_with(tag, '#') GROUP BY day, tag
),
rises AS (
  SELECT u.day, u.tag, u.n, coalesce(sum(b.n), 0) AS earlier
  FROM uses u LEFT JOIN uses b ON b.tag = u.tag AND b.day BETWEEN u.day - 7 AND u.day - 1
  GROUP BY u.day, u.tag, u.n
)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n, earlier / 7.0::DOUBLE AS usual FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * n - earlier DESC, n DESC, tag) AS rank FROM rises WHERE 7 * n > earlier
) WHERE rank <= 5 AND day >= (SELECT min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) + 7 FROM archive)
