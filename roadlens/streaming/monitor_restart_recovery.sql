-- The uninterrupted monitor result, which a restart from the checkpoint must reproduce.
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
  SELECT message_id, arrived_at, to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AS batch_start,
         f[9] AS report_id, CAST(f[2] AS DOUBLE) AS avg_measured_time, CAST(f[3] AS DOUBLE) AS avg_speed,
         CAST(f[7] AS DOUBLE) AS vehicle_count
  FROM v WHERE valid AND CAST(f[7] AS DOUBLE) > 0
),
joined AS (
  SELECT a.message_id, a.batch_start, a.report_id, a.avg_measured_time, a.avg_speed, a.vehicle_count,
         s.street_1, s.lat_1, s.lon_1, s.city_1, s.street_2, s.lat_2, s.lon_2, s.city_2
  FROM active a JOIN road_segments s ON a.report_id = s.report_id
),
batches AS (SELECT DISTINCT batch_start FROM active),
bstats AS (
  SELECT b.batch_start, count(j.message_id) AS n,
    avg(j.avg_measured_time) AS avg_measured_time_avg, min(j.avg_measured_time) AS avg_measured_time_min, max(j.avg_measured_time) AS avg_measured_time_max,
    avg(j.avg_speed) AS avg_speed_avg, min(j.avg_speed) AS avg_speed_min, max(j.avg_speed) AS avg_speed_max,
    avg(j.vehicle_count) AS vehicle_count_avg, min(j.vehicle_count) AS vehicle_count_min, max(j.vehicle_count) AS vehicle_count_max
  FROM batches b LEFT JOIN joined j ON b.batch_start = j.batch_start GROUP BY b.batch_start
),
lstats AS (
  SELECT batch_start, 'street' AS level, street_1 AS key, count(*) AS n,
    avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
    avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
    avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max FROM joined WHERE street_1 = street_2 GROUP BY 1, 2, 3
  UNION ALL
  SELECT batch_start, 'city', city_1, count(*) AS n,
    avg(avg_measured_time) AS avg_measured_time_avg, min(avg_measured_time) AS avg_measured_time_min, max(avg_measured_time) AS avg_measured_time_max,
    avg(avg_speed) AS avg_speed_avg, min(avg_speed) AS avg_speed_min, max(avg_speed) AS avg_speed_max,
    avg(vehicle_count) AS vehicle_count_avg, min(vehicle_count) AS vehicle_count_min, max(vehicle_count) AS vehicle_count_max FROM joined WHERE city_1 = city_2 GROUP BY 1, 2, 3
),
keyed AS (
  SELECT batch_start, level, key, metric, value FROM (
    UNPIVOT lstats ON avg_measured_time_avg, avg_measured_time_min, avg_measured_time_max,
      avg_speed_avg, avg_speed_min, avg_speed_max, vehicle_count_avg, vehicle_count_min, vehicle_count_max
    INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
),
batch_long AS (
  SELECT batch_start, 'batch' AS level, CAST(NULL AS VARCHAR) AS key, metric, value FROM (
    UNPIVOT (SELECT batch_start, CAST(n AS DOUBLE) AS n, avg_measured_time_avg, avg_measured_time_min, avg_measured_time_max,
                    avg_speed_avg, avg_speed_min, avg_speed_max, vehicle_count_avg, vehicle_count_min, vehicle_count_max FROM bstats)
    ON n, avg_measured_time_avg, avg_measured_time_min, avg_measured_time_max,
       avg_speed_avg, avg_speed_min, avg_speed_max, vehicle_count_avg, vehicle_count_min, vehicle_count_max
    INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
)
SELECT * FROM batch_long UNION ALL SELECT * FROM keyed
