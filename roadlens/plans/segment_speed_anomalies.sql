-- Readings below half or above twice the median speed of their segment and UTC hour of day.
-- The median is exact here (value at rank ceil(n/2)); the job's sketch equals it while a
-- (segment, hour) group holds fewer than 2000 speeds.
WITH t AS (
  SELECT reading_id, report_id, observed_at, avg_speed,
         CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM traffic_readings WHERE avg_speed IS NOT NULL AND observed_at IS NOT NULL
),
r AS (
  SELECT report_id, hour, avg_speed,
         row_number() OVER (PARTITION BY report_id, hour ORDER BY avg_speed) AS k,
         count(*) OVER (PARTITION BY report_id, hour) AS n
  FROM t
),
med AS (SELECT report_id, hour, avg_speed AS typical_speed FROM r WHERE k = CAST(ceil(n * 0.5) AS BIGINT))
SELECT t.reading_id, t.report_id, t.observed_at, t.hour, t.avg_speed, m.typical_speed,
       CASE WHEN m.typical_speed = 0 THEN 'inf'::DOUBLE ELSE t.avg_speed / m.typical_speed END AS ratio
FROM t JOIN med m ON t.report_id = m.report_id AND t.hour = m.hour
WHERE t.avg_speed * 2 < m.typical_speed OR t.avg_speed > m.typical_speed * 2
