-- Crash signals with the raising reading's event id, position and odometer.
WITH readings AS (
  SELECT *, sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag
  FROM telemetry_events
  WHERE event_time IS NOT NULL
), paired AS (
  SELECT *, lag(speed_kmph) OVER w AS prev_speed, lag(event_time) OVER w AS prev_time
  FROM readings
  WINDOW w AS (PARTITION BY vehicle_id
               ORDER BY event_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST)
), crash AS (
  SELECT vehicle_id, event_time AS signal_time, speed_kmph, prev_speed,
         speed_kmph - prev_speed AS speed_delta, accel_mag,
         CASE WHEN speed_kmph - prev_speed <= -40 THEN 'HARD_DECEL' ELSE 'IMPACT_SPIKE' END AS reason,
         event_id, gps, odometer_km
  FROM paired
  WHERE prev_time IS NOT NULL
    AND event_time - prev_time <= INTERVAL 2 SECOND
    AND (speed_kmph - prev_speed <= -40 OR accel_mag >= 25)
)
SELECT vehicle_id, signal_time, speed_kmph, prev_speed, speed_delta, accel_mag, reason,
       event_id, gps.lat AS lat, gps.lon AS lon, gps.heading AS heading, odometer_km
FROM crash
