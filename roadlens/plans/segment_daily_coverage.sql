-- Per segment and UTC day: distinct stamps, rows and missing five-minute intervals.
SELECT report_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT observed_at) AS intervals, count(*) AS n,
  greatest(288 - count(DISTINCT observed_at), 0) AS missing
FROM traffic_readings WHERE observed_at IS NOT NULL GROUP BY 1, 2
