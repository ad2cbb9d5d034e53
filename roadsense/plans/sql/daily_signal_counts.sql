-- Daily crash and engine signals by reason, with distinct vehicles.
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
), stats AS (
  SELECT vehicle_id,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10) AS window_start,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10) AS window_end,
         count(*) AS readings,
         avg(engine_load_pct) AS avg_load,
         stddev_samp(engine_load_pct) AS stddev_load,
         max(engine_load_pct) - min(engine_load_pct) AS load_range,
         list_sort(list_distinct(flatten(list(dtc_codes)))) AS codes,
         count(*) FILTER (WHERE len(dtc_codes) > 0) AS coded_readings
  FROM telemetry_events
  WHERE event_time IS NOT NULL
  GROUP BY 1, 2, 3
), engine AS (
  SELECT * FROM stats WHERE stddev_load > 15 OR load_range > 40
), rows AS (
  SELECT CAST(signal_time AS DATE) AS day, 'CRASH' AS kind, reason, vehicle_id FROM crash
  UNION ALL
  SELECT CAST(window_start AS DATE), 'ENGINE', 'ENGINE_LOAD_INSTABILITY', vehicle_id FROM engine
)
SELECT day, kind, reason, count(*) AS signals, count(DISTINCT vehicle_id) AS vehicles FROM rows GROUP BY 1, 2, 3
