-- Rows and vehicles per city and UTC day.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, city_1 AS city,
  count(*) AS n, sum(vehicle_count) AS vehicle_count_sum
FROM joined WHERE city_1 = city_2 AND observed_at IS NOT NULL GROUP BY 1, 2
