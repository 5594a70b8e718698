-- Rows, mean speed and vehicles per street and UTC hour.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
SELECT to_timestamp(floor(epoch_us(observed_at) / 3600000000) * 3600) AS hour_start, street_1 AS street,
  count(*) AS n, avg(avg_speed) AS avg_speed_avg, sum(vehicle_count) AS vehicle_count_sum
FROM joined WHERE street_1 = street_2 AND observed_at IS NOT NULL GROUP BY 1, 2
