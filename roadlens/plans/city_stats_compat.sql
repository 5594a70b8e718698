-- City statistics with minima capped at 500 and maxima floored at 0.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
SELECT city_1 AS city, count(*) AS n,
  avg(avg_measured_time) AS avg_measured_time_avg, least(min(avg_measured_time), 500.0) AS avg_measured_time_min, greatest(max(avg_measured_time), 0.0) AS avg_measured_time_max,
  avg(avg_speed) AS avg_speed_avg, least(min(avg_speed), 500.0) AS avg_speed_min, greatest(max(avg_speed), 0.0) AS avg_speed_max,
  avg(vehicle_count) AS vehicle_count_avg, least(min(vehicle_count), 500.0) AS vehicle_count_min, greatest(max(vehicle_count), 0.0) AS vehicle_count_max
FROM joined WHERE city_1 = city_2 GROUP BY city_1
