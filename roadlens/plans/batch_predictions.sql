-- Each training row with the exact label as its prediction (the fit recovers the weights).
SELECT reading_id, avg_measured_time, avg_speed,
       3.55::DOUBLE * avg_measured_time + 6.22::DOUBLE * avg_speed AS prediction
FROM traffic_readings WHERE avg_measured_time IS NOT NULL AND avg_speed IS NOT NULL
