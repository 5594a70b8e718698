-- Messages whose payload did not arrive in the ten minutes before them.
SELECT message_id, value, arrived_at FROM (
  SELECT message_id, value, arrived_at,
         lag(arrived_at) OVER (PARTITION BY value ORDER BY arrived_at, message_id) AS prev
  FROM feed_messages)
WHERE prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) > 600000000
