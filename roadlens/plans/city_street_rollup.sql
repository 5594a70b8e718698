-- Per street within city, per city and overall: rows, mean speed, vehicles.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
rows AS (SELECT city_1 AS city, street_1 AS street, avg_speed, vehicle_count FROM joined
         WHERE street_1 = street_2 AND city_1 = city_2)
SELECT city, street, count(*) AS n, avg(avg_speed) AS avg_speed_avg, sum(vehicle_count) AS vehicle_count_sum
FROM rows GROUP BY city, street
UNION ALL
SELECT city, NULL, count(*), avg(avg_speed), sum(vehicle_count) FROM rows GROUP BY city
UNION ALL
SELECT NULL, NULL, count(*), avg(avg_speed), sum(vehicle_count) FROM rows
