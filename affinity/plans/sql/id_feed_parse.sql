-- Lines that are an optional sign and decimal digits fitting a signed 64-bit integer, after trimming spaces.
SELECT received_at, TRY_CAST(trim(line, ' ') AS BIGINT) AS id
FROM id_feed
WHERE regexp_full_match(trim(line, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(line, ' ') AS BIGINT) IS NOT NULL
