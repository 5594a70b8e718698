-- Cities of each batch by peak vehicle count, ties by name.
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
peaks AS (SELECT batch_start, city_1 AS city, max(vehicle_count) AS m FROM joined WHERE city_1 = city_2 GROUP BY 1, 2)
SELECT batch_start, row_number() OVER (PARTITION BY batch_start ORDER BY m DESC, city) AS position, city, m AS vehicle_count_max
FROM peaks
