-- The ten streets with the lowest mean speed.
WITH joined AS (
  SELECT r.*, s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
),
speeds AS (SELECT street_1 AS street, avg(avg_speed) AS avg_speed_avg, count(*) AS n FROM joined
           WHERE street_1 = street_2 GROUP BY street_1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_speed_avg, street) AS position, street, avg_speed_avg, n
  FROM speeds WHERE avg_speed_avg IS NOT NULL) WHERE position <= 10
