-- Each reading with a device time, paired with the reading before it for the same vehicle.
WITH readings AS (
  SELECT vehicle_id, event_id, event_time, speed_kmph,
         sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag
  FROM telemetry_events
  WHERE event_time IS NOT NULL
), paired AS (
  SELECT *, lag(speed_kmph) OVER w AS prev_speed, lag(event_time) OVER w AS prev_time
  FROM readings
  WINDOW w AS (PARTITION BY vehicle_id
               ORDER BY event_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST)
)
SELECT vehicle_id, event_id, event_time, speed_kmph, prev_speed,
       speed_kmph - prev_speed AS speed_delta,
       CAST(floor((epoch_us(event_time) - epoch_us(prev_time)) / 1000) AS BIGINT) AS gap_ms,
       accel_mag
FROM paired
