-- Region, street and city statistics in one long table.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
tagged AS (
  SELECT 'region' AS level, CAST(NULL AS VARCHAR) AS key, * FROM joined WHERE lat_1 > 56 AND lat_1 < 57 AND lon_1 > 10 AND lon_1 < 11 AND lat_2 > 56 AND lat_2 < 57 AND lon_2 > 10 AND lon_2 < 11
  UNION ALL SELECT 'street', street_1, * FROM joined WHERE street_1 = street_2
  UNION ALL SELECT 'city', city_1, * FROM joined WHERE city_1 = city_2
),
grouped AS (
  SELECT level, key, count(*) AS n,
  avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
  avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
  avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max FROM tagged GROUP BY level, key
)
SELECT * FROM grouped
UNION ALL
SELECT 'region', NULL, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM grouped WHERE level = 'region')
