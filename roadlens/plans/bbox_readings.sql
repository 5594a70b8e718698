-- Joined readings with both segment end points strictly inside 56..57 by 10..11.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
SELECT * FROM joined WHERE lat_1 > 56 AND lat_1 < 57 AND lon_1 > 10 AND lon_1 < 11 AND lat_2 > 56 AND lat_2 < 57 AND lon_2 > 10 AND lon_2 < 11
