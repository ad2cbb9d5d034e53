-- Unstable 10-second windows of engine load on the event_time clock (strict thresholds).
WITH stats AS (
  SELECT vehicle_id,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10) AS window_start,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10) AS window_end,
         avg(engine_load_pct) AS avg_load,
         stddev_samp(engine_load_pct) AS stddev_load,
         max(engine_load_pct) - min(engine_load_pct) AS load_range
  FROM telemetry_events
  WHERE event_time IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, 'ENGINE_LOAD_INSTABILITY' AS reason
FROM stats
WHERE stddev_load > 15 OR load_range > 40
