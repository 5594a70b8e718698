-- For each street, the UTC hour of day with the most vehicles (earliest on ties).
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
per_hour AS (
  SELECT street_1 AS street, CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, sum(vehicle_count) AS s
  FROM joined WHERE street_1 = street_2 AND observed_at IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY 1, 2)
SELECT street, hour AS peak_hour, s AS vehicle_count_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY street ORDER BY s DESC, hour) AS k FROM per_hour) WHERE k = 1
