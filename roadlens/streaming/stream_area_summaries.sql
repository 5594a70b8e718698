-- Per 10-second arrival batch and named area: count and statistics of active joined readings.
WITH d AS (
  SELECT message_id, value, arrived_at,
         string_split(regexp_replace(
           CASE WHEN regexp_full_match(value, '"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
                THEN json_extract_string(value, '$') ELSE value END,
           '[\r\n]+$', ''), ',') AS f
  FROM feed_messages
),
v AS (
  SELECT *, (len(f) >= 9
    AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'), false)) AS valid,
    CASE WHEN coalesce(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
         THEN CAST(try_strptime(f[6], '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_time
  FROM d
),
active AS (
  SELECT message_id, to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AS batch_start,
         f[9] AS report_id, CAST(f[2] AS DOUBLE) AS avg_measured_time, CAST(f[3] AS DOUBLE) AS avg_speed,
         CAST(f[7] AS DOUBLE) AS vehicle_count
  FROM v WHERE valid AND CAST(f[7] AS DOUBLE) > 0
),
hits AS (
  SELECT a.batch_start, ar.area_id, ar.area_name, a.avg_measured_time, a.avg_speed, a.vehicle_count
  FROM active a
  JOIN road_segments s ON a.report_id = s.report_id
  JOIN areas ar
    ON s.lat_1 > ar.lat_min AND s.lat_1 < ar.lat_max AND s.lon_1 > ar.lon_min AND s.lon_1 < ar.lon_max
   AND s.lat_2 > ar.lat_min AND s.lat_2 < ar.lat_max AND s.lon_2 > ar.lon_min AND s.lon_2 < ar.lon_max
)
SELECT batch_start, area_id, area_name, count(*) AS n,
  avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
  avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
  avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max
FROM hits GROUP BY batch_start, area_id, area_name
