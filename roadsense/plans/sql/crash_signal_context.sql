-- Readings of the same vehicle from 10 s before to 10 s after each crash signal.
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
SELECT c.vehicle_id, c.signal_time, c.reason, t.event_time,
       CAST(floor((epoch_us(t.event_time) - epoch_us(c.signal_time)) / 1000) AS BIGINT) AS offset_ms,
       t.speed_kmph, t.engine_load_pct,
       sqrt(t.accel.x * t.accel.x + t.accel.y * t.accel.y + t.accel.z * t.accel.z) AS accel_mag
FROM crash c JOIN telemetry_events t
  ON t.vehicle_id = c.vehicle_id
 AND t.event_time BETWEEN c.signal_time - INTERVAL 10 SECOND AND c.signal_time + INTERVAL 10 SECOND
