-- Distinct street names with every non-ASCII code point replaced by X.
SELECT street, regexp_replace(street, '[^\x00-\x7F]', 'X', 'g') AS ascii_name FROM (
  SELECT street_1 AS street FROM road_segments WHERE street_1 IS NOT NULL
  UNION SELECT street_2 FROM road_segments WHERE street_2 IS NOT NULL)
