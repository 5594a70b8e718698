-- Each street with the smallest street name in its connected component.
WITH RECURSIVE
nodes AS (
  SELECT street_1 AS street FROM road_segments WHERE street_1 IS NOT NULL AND street_1 <> ''
  UNION SELECT street_2 FROM road_segments WHERE street_2 IS NOT NULL AND street_2 <> ''),
edges AS (
  SELECT street_1 AS src, street_2 AS dst FROM road_segments
  WHERE street_1 <> '' AND street_2 <> '' AND street_1 <> street_2
  UNION SELECT street_2, street_1 FROM road_segments
  WHERE street_1 <> '' AND street_2 <> '' AND street_1 <> street_2),
reach(street, other) AS (
  SELECT street, street FROM nodes
  UNION SELECT r.street, e.dst FROM reach r JOIN edges e ON r.other = e.src)
SELECT street, min(other) AS component FROM reach GROUP BY street
