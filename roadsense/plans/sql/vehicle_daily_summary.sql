-- Per vehicle and UTC day: readings, speeds, distance, crash signals and unstable windows.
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
), days AS (
  SELECT vehicle_id, CAST(event_time AS DATE) AS day, count(*) AS readings, max(speed_kmph) AS max_speed,
         avg(speed_kmph) AS avg_speed, max(odometer_km) - min(odometer_km) AS distance_km
  FROM telemetry_events WHERE event_time IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT vehicle_id, CAST(signal_time AS DATE) AS day, count(*) AS n FROM crash GROUP BY 1, 2
), e AS (
  SELECT vehicle_id, CAST(window_start AS DATE) AS day, count(*) AS n FROM engine GROUP BY 1, 2
)
SELECT d.vehicle_id, d.day, d.readings, d.max_speed, d.avg_speed, d.distance_km,
       coalesce(c.n, 0) AS crash_signals, coalesce(e.n, 0) AS unstable_windows
FROM days d
LEFT JOIN c ON c.vehicle_id = d.vehicle_id AND c.day = d.day
LEFT JOIN e ON e.vehicle_id = d.vehicle_id AND e.day = d.day
