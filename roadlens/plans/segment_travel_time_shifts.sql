WITH used AS (
  SELECT DISTINCT reading_id, report_id, avg_measured_time AS t, CAST(observed_at AS DATE) AS day
  FROM traffic_readings WHERE observed_at IS NOT NULL AND avg_measured_time > 0
), days AS (SELECT DISTINCT report_id, day FROM used), sides AS (
  SELECT d.report_id, d.day, avg(t) FILTER (u.day < d.day) AS before, avg(t) FILTER (u.day >= d.day) AS after,
    coalesce(var_pop(t) FILTER (u.day < d.day) * count(*) FILTER (u.day < d.day), 0)
      + var_pop(t) FILTER (u.day >= d.day) * count(*) FILTER (u.day >= d.day) AS rest,
    var_pop(t) * count(*) AS total
  FROM days d JOIN used u USING (report_id) GROUP BY d.report_id, d.day
  HAVING count(DISTINCT u.day) FILTER (u.day < d.day) >= 7 AND count(DISTINCT u.day) FILTER (u.day >= d.day) >= 7 AND min(t) < max(t)
), best AS (SELECT *, min(rest) OVER (PARTITION BY report_id) AS least FROM sides)
SELECT report_id, day AS shift_day, before AS time_before, after AS time_after, 1 - rest / total AS explained
FROM best WHERE rest - least < 1e-9 * total QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY day) = 1
