-- Crash signals on the event_time clock: a drop of 40 km/h or more, or a magnitude of 25 or more,
-- against the previous reading of the same vehicle at most 2 s older.
WITH readings AS (
  SELECT vehicle_id, event_id, event_time AS ts, speed_kmph,
         sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag
  FROM telemetry_events
  WHERE event_time IS NOT NULL
), paired AS (
  SELECT *, lag(speed_kmph) OVER w AS prev_speed, lag(ts) OVER w AS prev_time
  FROM readings
  WINDOW w AS (PARTITION BY vehicle_id
               ORDER BY ts, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST)
)
SELECT vehicle_id, ts AS signal_time, speed_kmph, prev_speed,
       speed_kmph - prev_speed AS speed_delta, accel_mag,
       CASE WHEN speed_kmph - prev_speed <= -40 THEN 'HARD_DECEL' ELSE 'IMPACT_SPIKE' END AS reason
FROM paired
WHERE prev_time IS NOT NULL
  AND ts - prev_time <= INTERVAL 2 SECOND
  AND (speed_kmph - prev_speed <= -40 OR accel_mag >= 25)
