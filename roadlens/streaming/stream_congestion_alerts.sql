-- Runs of messages in which a segment is slower than half its normal speed, and when each run ended.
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
once AS (SELECT DISTINCT ON (reading_id) report_id, avg_speed FROM traffic_readings WHERE vehicle_count > 0 AND avg_speed IS NOT NULL),
normal AS (SELECT report_id, avg(avg_speed) AS normal_speed FROM once GROUP BY report_id),
known AS (
  SELECT message_id, report_id, event_time, arrived_at, CAST(f[3] AS DOUBLE) AS speed, CAST(f[3] AS DOUBLE) < normal_speed / 2 AS slow
  FROM v JOIN normal ON report_id = f[9]
  WHERE valid AND event_time IS NOT NULL AND CAST(f[7] AS DOUBLE) > 0
),
newest AS (
  SELECT *, max(event_time) OVER (PARTITION BY report_id ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM known
),
counted AS (
  SELECT *, lag(slow, 1, false) OVER o AS was_slow, lead(arrived_at) OVER o AS next_at, lead(slow, 1, false) OVER o AS goes_on
  FROM newest WHERE before IS NULL OR event_time > before
  WINDOW o AS (PARTITION BY report_id ORDER BY arrived_at, message_id)
),
runs AS (
  SELECT *, count(*) FILTER (slow AND NOT was_slow) OVER (PARTITION BY report_id ORDER BY arrived_at, message_id) AS run FROM counted
)
SELECT min_by(message_id, (arrived_at, message_id)) AS message_id, report_id, min(arrived_at) AS raised_at,
       max(next_at) FILTER (NOT goes_on) AS cleared_at, min(speed) AS lowest_speed
FROM runs WHERE slow GROUP BY report_id, run
