-- Congestion episodes linked through a shared place and at most 30 minutes between them, merged into jams.
WITH RECURSIVE once AS (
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
runs AS (SELECT *, sum(starts) OVER (PARTITION BY report_id ORDER BY observed_at) AS run FROM begun),
episodes AS (
  SELECT report_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, sum(vehicles) AS vehicles
  FROM runs GROUP BY report_id, run
),
numbered_episodes AS (SELECT *, row_number() OVER (ORDER BY started_at, report_id) AS id FROM episodes),
places AS (
  SELECT report_id, street_1 AS street, city_1 AS city FROM road_segments WHERE street_1 <> '' AND city_1 <> ''
  UNION SELECT report_id, street_2, city_2 FROM road_segments WHERE street_2 <> '' AND city_2 <> ''
),
placed AS (SELECT * FROM numbered_episodes JOIN places USING (report_id)),
links AS (
  SELECT DISTINCT a.id AS one, b.id AS other FROM placed a JOIN placed b
    ON a.street = b.street AND a.city = b.city AND a.id <> b.id
    AND a.started_at <= b.ended_at + INTERVAL 30 MINUTE AND b.started_at <= a.ended_at + INTERVAL 30 MINUTE
),
reach(id, other) AS (
  SELECT id, id FROM numbered_episodes
  UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.one
),
jam AS (SELECT id, min(other) AS first FROM reach GROUP BY id)
SELECT f.report_id, f.started_at, max(e.ended_at) AS ended_at, count(DISTINCT e.report_id) AS segments,
       count(*) AS episodes, sum(e.vehicles) AS vehicle_count_sum
FROM jam JOIN numbered_episodes e USING (id) JOIN numbered_episodes f ON f.id = jam.first
GROUP BY f.report_id, f.started_at
