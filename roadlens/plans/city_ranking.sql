-- Cities by peak vehicle count, busiest first, ties by name.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
peaks AS (SELECT city_1 AS city, max(vehicle_count) AS vehicle_count_max FROM joined
          WHERE city_1 = city_2 GROUP BY city_1)
SELECT row_number() OVER (ORDER BY vehicle_count_max DESC, city) AS position, city, vehicle_count_max
FROM peaks WHERE vehicle_count_max IS NOT NULL
