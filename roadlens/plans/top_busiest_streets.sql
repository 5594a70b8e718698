-- The ten streets with the most vehicles counted.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
sums AS (SELECT street_1 AS street, sum(vehicle_count) AS vehicle_count_sum FROM joined
         WHERE street_1 = street_2 GROUP BY street_1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY vehicle_count_sum DESC, street) AS position, street, vehicle_count_sum
  FROM sums WHERE vehicle_count_sum IS NOT NULL) WHERE position <= 10
