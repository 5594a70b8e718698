-- Per segment id: rows and the rows of each fault kind.
SELECT report_id, count(*) AS n,
  count(*) FILTER (WHERE status = 'OK') AS status_ok,
  count(*) FILTER (WHERE status IS NULL OR status <> 'OK') AS status_other,
  count(*) FILTER (WHERE avg_measured_time = -1) AS time_errors,
  count(*) FILTER (WHERE avg_measured_time = 0 AND avg_speed = 0 AND vehicle_count = 0) AS stalled,
  count(*) FILTER (WHERE avg_measured_time IS NULL OR avg_speed IS NULL OR vehicle_count IS NULL) AS missing_measures,
  count(*) FILTER (WHERE observed_at IS NULL) AS missing_time,
  count(*) FILTER (WHERE epoch_us(observed_at) < 946684800000000) AS clock_resets
FROM traffic_readings GROUP BY report_id
