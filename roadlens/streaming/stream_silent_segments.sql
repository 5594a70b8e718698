-- Times of more than an hour between two messages of a segment, or since its last one.
WITH decoded AS (
  SELECT arrived_at,
         string_split(regexp_replace(
           CASE WHEN regexp_full_match(value, '"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
                THEN json_extract_string(value, '$') ELSE value END,
           '[\r\n]+$', ''), ',') AS f
  FROM feed_messages
),
heard AS (
  SELECT f[9] AS report_id, arrived_at FROM decoded
  WHERE len(f) >= 9
    AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'), false)
    AND f[9] IN (SELECT report_id FROM road_segments)
),
gaps AS (
  SELECT report_id, arrived_at AS silent_from, lead(arrived_at) OVER (PARTITION BY report_id ORDER BY arrived_at) AS silent_until
  FROM heard
)
SELECT report_id, silent_from, silent_until FROM gaps
WHERE coalesce(silent_until, (SELECT max(arrived_at) FROM feed_messages)) - silent_from > INTERVAL 60 MINUTE
