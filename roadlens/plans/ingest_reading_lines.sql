-- Typed readings from the reading lines that parse.
WITH p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM reading_lines
)
SELECT file_name, line_no, f[9] AS report_id, CAST(f[2] AS DOUBLE) AS avg_measured_time,
       CAST(f[3] AS DOUBLE) AS avg_speed, CAST(f[7] AS DOUBLE) AS vehicle_count
FROM p
WHERE len(f) >= 9
  AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'), false)
