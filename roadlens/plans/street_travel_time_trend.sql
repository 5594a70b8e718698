-- Exact median travel time per street and UTC day, and its change against seven days before.
WITH daily AS (
  SELECT s.street_1 AS street, CAST(r.observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS n, quantile_disc(r.avg_measured_time, 0.5) AS median_time
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
  WHERE s.street_1 = s.street_2 AND r.observed_at IS NOT NULL AND r.avg_measured_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.street, d.day, d.n, d.median_time, d.median_time - b.median_time AS change
FROM daily d LEFT JOIN daily b ON b.street = d.street AND b.day = d.day - 7
