-- Reading lines that fail to parse: fewer than nine fields or a non-numeric measure.
WITH p AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM reading_lines
)
SELECT file_name, line_no, line FROM p
WHERE NOT (len(f) >= 9
  AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'), false))
