-- Per street and UTC hour of day: rows, mean speed and mean travel time.
WITH joined AS (
  SELECT r.*, s.street_1, s.street_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
SELECT street_1 AS street, CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n,
       avg(avg_speed) AS avg_speed_avg, avg(avg_measured_time) AS avg_measured_time_avg
FROM joined WHERE street_1 = street_2 AND observed_at IS NOT NULL GROUP BY 1, 2
