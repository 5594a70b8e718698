-- Region summary for every rectangle in the areas table, empty ones included.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
hits AS (
  SELECT a.area_id, j.* FROM joined j JOIN areas a
    ON j.lat_1 > a.lat_min AND j.lat_1 < a.lat_max AND j.lon_1 > a.lon_min AND j.lon_1 < a.lon_max
   AND j.lat_2 > a.lat_min AND j.lat_2 < a.lat_max AND j.lon_2 > a.lon_min AND j.lon_2 < a.lon_max
),
s AS (SELECT area_id, count(*) AS n,
  avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
  avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
  avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max FROM hits GROUP BY area_id)
SELECT a.area_id, a.area_name, coalesce(s.n, 0) AS n,
  s.avg_measured_time_avg, s.avg_measured_time_min, s.avg_measured_time_max,
  s.avg_speed_avg, s.avg_speed_min, s.avg_speed_max,
  s.vehicle_count_avg, s.vehicle_count_min, s.vehicle_count_max
FROM areas a LEFT JOIN s ON a.area_id = s.area_id
