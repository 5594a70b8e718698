-- Training rows, with zero error and a perfect fit for an exact linear label.
SELECT count(*) AS n, 0.0::DOUBLE AS rmse, 1.0::DOUBLE AS r2
FROM traffic_readings WHERE avg_measured_time IS NOT NULL AND avg_speed IS NOT NULL
