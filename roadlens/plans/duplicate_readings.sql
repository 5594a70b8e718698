-- Readings whose every column repeats in another row.
SELECT reading_id, report_id, count(*) AS copies FROM traffic_readings
GROUP BY reading_id, report_id, status, avg_measured_time, avg_speed, ext_id, median_measured_time, vehicle_count, observed_at HAVING count(*) > 1
