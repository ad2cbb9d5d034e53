-- Rows raising a crash signal on exactly one clock (device time or broker time).
WITH base AS (
  SELECT *, sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag,
         row_number() OVER () AS rn
  FROM telemetry_events
), by_event AS (
  SELECT *,
         CASE WHEN event_time IS NOT NULL THEN lag(speed_kmph) OVER e END AS e_prev_speed,
         CASE WHEN event_time IS NOT NULL THEN lag(event_time) OVER e END AS e_prev_time
  FROM base
  WINDOW e AS (PARTITION BY vehicle_id, event_time IS NULL
               ORDER BY event_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST, record_time, rn)
), by_record AS (
  SELECT *, lag(speed_kmph) OVER r AS r_prev_speed, lag(record_time) OVER r AS r_prev_time
  FROM by_event
  WINDOW r AS (PARTITION BY vehicle_id
               ORDER BY record_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST, event_time NULLS FIRST, rn)
), judged AS (
  SELECT *,
    CASE WHEN e_prev_time IS NOT NULL AND event_time - e_prev_time <= INTERVAL 2 SECOND
          AND (speed_kmph - e_prev_speed <= -40 OR accel_mag >= 25)
         THEN CASE WHEN speed_kmph - e_prev_speed <= -40 THEN 'HARD_DECEL' ELSE 'IMPACT_SPIKE' END END AS device,
    CASE WHEN r_prev_time IS NOT NULL AND record_time - r_prev_time <= INTERVAL 2 SECOND
          AND (speed_kmph - r_prev_speed <= -40 OR accel_mag >= 25)
         THEN CASE WHEN speed_kmph - r_prev_speed <= -40 THEN 'HARD_DECEL' ELSE 'IMPACT_SPIKE' END END AS broker
  FROM by_record
)
SELECT vehicle_id, event_id, event_time, record_time,
       CASE WHEN device IS NOT NULL THEN 'EVENT_TIME' ELSE 'RECORD_TIME' END AS only,
       coalesce(device, broker) AS reason
FROM judged
WHERE (device IS NULL) <> (broker IS NULL)
