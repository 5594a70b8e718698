WITH used AS (
  SELECT DISTINCT reading_id, report_id, avg_measured_time AS t, vehicle_count AS v
  FROM traffic_readings WHERE avg_measured_time > 0 AND vehicle_count > 0
), free AS (
  SELECT report_id, min(t) AS free FROM (
    SELECT a.report_id, a.t, (SELECT count(*) FROM used b WHERE b.report_id = a.report_id AND b.t <= a.t) AS as_fast,
      (SELECT count(*) FROM used b WHERE b.report_id = a.report_id) AS n
    FROM (SELECT DISTINCT report_id, t FROM used) a)
  WHERE 100 * as_fast >= 15 * n GROUP BY report_id
), streets AS (SELECT DISTINCT report_id, street_1 AS street FROM road_segments WHERE street_1 = street_2)
SELECT street, count(*) AS n, sum(v) AS vehicle_count_sum, sum(greatest(t - free, 0) * v) / 3600 AS hours_lost
FROM used JOIN free USING (report_id) JOIN streets USING (report_id) GROUP BY street
