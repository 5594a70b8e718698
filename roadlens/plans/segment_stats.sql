-- Statistics per stored segment id.
SELECT report_id, count(*) AS n,
  avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
  avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
  avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max
FROM traffic_readings GROUP BY report_id
