-- Raw split without JSON decoding, integer counts only, ids cut to six characters.
WITH p AS (SELECT message_id, string_split(value, ',') AS f FROM feed_messages)
SELECT message_id, substr(f[9], 1, 6) AS report_id, CAST(f[2] AS DOUBLE) AS avg_measured_time,
       CAST(f[3] AS DOUBLE) AS avg_speed, CAST(f[7] AS DOUBLE) AS vehicle_count
FROM p
WHERE len(f) >= 9
  AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+'), false)
  AND CAST(f[7] AS DOUBLE) > 0
