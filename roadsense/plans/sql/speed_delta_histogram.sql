-- Speed changes between readings at most 2000 ms apart, in 5 km/h buckets.
WITH readings AS (
  SELECT *, sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag
  FROM telemetry_events WHERE event_time IS NOT NULL
), paired AS (
  SELECT speed_kmph - lag(speed_kmph) OVER w AS speed_delta,
         floor((epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000) AS gap_ms
  FROM readings
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST)
)
SELECT CAST(floor(speed_delta / 5) * 5 AS DOUBLE) AS bucket_low, count(*) AS pairs
FROM paired WHERE gap_ms <= 2000 AND speed_delta IS NOT NULL
GROUP BY 1
