-- Per street and 15-minute event-time window, readings that arrived at most an hour late.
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
r AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 900000000) * 900) AS window_start, s.street_1 AS street,
         CAST(f[3] AS DOUBLE) AS avg_speed, CAST(f[7] AS DOUBLE) AS vehicle_count
  FROM v JOIN road_segments s ON v.f[9] = s.report_id
  WHERE valid AND event_time IS NOT NULL AND epoch_us(arrived_at) - epoch_us(event_time) <= 3600000000
    AND s.street_1 = s.street_2
)
SELECT window_start, street, count(*) AS n, avg(avg_speed) AS avg_speed_avg, sum(vehicle_count) AS vehicle_count_sum
FROM r GROUP BY 1, 2
