-- Segment ids listed more than once, with the number of distinct versions.
SELECT report_id, sum(c) AS n_rows, count(*) AS n_versions FROM (
  SELECT report_id, street_1, lat_1, lon_1, city_1, street_2, lat_2, lon_2, city_2, count(*) AS c
  FROM road_segments GROUP BY ALL)
GROUP BY report_id HAVING sum(c) > 1
