-- Segment ids carrying at least one percent of all readings, with exact counts.
SELECT report_id, count(*) AS approx_rows FROM traffic_readings GROUP BY report_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM traffic_readings)
