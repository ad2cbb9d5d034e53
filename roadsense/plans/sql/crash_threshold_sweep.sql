-- Crash signal counts for a grid of speed-drop and impact thresholds.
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
), close AS (
  SELECT speed_kmph - prev_speed AS speed_delta, accel_mag FROM paired
  WHERE prev_time IS NOT NULL AND event_time - prev_time <= INTERVAL 2 SECOND
), grid AS (
  SELECT CAST(d AS DOUBLE) AS speed_drop, CAST(i AS DOUBLE) AS impact
  FROM (VALUES (30), (35), (40), (45), (50), (60)) a(d), (VALUES (15), (20), (25), (30), (35)) b(i)
)
SELECT g.speed_drop, g.impact,
       count(c.speed_delta) FILTER (WHERE c.speed_delta <= -g.speed_drop OR c.accel_mag >= g.impact) AS signals,
       count(c.speed_delta) FILTER (WHERE c.speed_delta <= -g.speed_drop) AS hard_decel,
       count(c.speed_delta) FILTER (WHERE NOT (c.speed_delta <= -g.speed_drop) AND c.accel_mag >= g.impact) AS impact_spike
FROM grid g LEFT JOIN close c ON TRUE
GROUP BY 1, 2
