-- Runs of times at which a segment's speed is below half its mean, with gaps of at most 30 minutes.
WITH once AS (
  SELECT DISTINCT ON (reading_id) report_id, observed_at, avg_speed, vehicle_count FROM traffic_readings
  WHERE observed_at IS NOT NULL AND avg_speed IS NOT NULL AND vehicle_count > 0
),
normal AS (SELECT report_id, avg(avg_speed) AS usual FROM once GROUP BY report_id),
times AS (
  SELECT report_id, observed_at, avg(avg_speed) AS speed, sum(vehicle_count) AS vehicles
  FROM once GROUP BY report_id, observed_at
),
numbered AS (
  SELECT t.*, speed < usual / 2 AS slow, row_number() OVER (PARTITION BY report_id ORDER BY observed_at) AS place
  FROM times t JOIN normal USING (report_id)
),
begun AS (
  SELECT a.*, CASE WHEN b.slow AND a.observed_at - b.observed_at <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM numbered a LEFT JOIN numbered b ON b.report_id = a.report_id AND b.place = a.place - 1
  WHERE a.slow
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY report_id ORDER BY observed_at) AS run FROM begun)
SELECT report_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS intervals,
       min(speed) AS lowest_speed, sum(vehicles) AS vehicle_count_sum
FROM runs GROUP BY report_id, run
