-- Least-squares weights and intercept from the normal equations of two features.
WITH t AS (
  SELECT avg_measured_time AS x1, avg_speed AS x2,
         3.55::DOUBLE * avg_measured_time + 6.22::DOUBLE * avg_speed AS y
  FROM traffic_readings WHERE avg_measured_time IS NOT NULL AND avg_speed IS NOT NULL
), m AS (
  SELECT covar_pop(x1, x1) AS v11, covar_pop(x2, x2) AS v22, covar_pop(x1, x2) AS v12,
         covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
  FROM t
), w AS (
  SELECT (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS w1,
         (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS w2, m1, m2, my
  FROM m
)
SELECT w1 AS weight_avg_measured_time, w2 AS weight_avg_speed, my - w1 * m1 - w2 * m2 AS intercept FROM w
