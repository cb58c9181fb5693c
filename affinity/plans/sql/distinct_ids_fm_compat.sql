-- Per 2-second window, 2 to the most trailing zero bits of any parsed ID (0 counts as none); 2^63 is cut to the greatest bigint.
WITH ids AS (
  SELECT received_at, TRY_CAST(trim(line, ' ') AS BIGINT) AS id
  FROM id_feed
  WHERE regexp_full_match(trim(line, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(line, ' ') AS BIGINT) IS NOT NULL
),
z AS (
  SELECT to_timestamp(CAST(floor(epoch(received_at) / 2) * 2 AS DOUBLE)) AS window_start,
         CASE WHEN id = 0 THEN 0 ELSE length(bin(id)) - length(rtrim(bin(id), '0')) END AS zeros
  FROM ids
)
SELECT window_start, CAST(max(zeros) AS INTEGER) AS max_zeros, COALESCE(TRY_CAST(pow(2, max(zeros)) AS BIGINT), 9223372036854775807) AS estimate
FROM z GROUP BY window_start
