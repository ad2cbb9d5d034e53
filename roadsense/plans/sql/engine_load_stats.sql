-- Load statistics per vehicle and epoch-aligned 10-second window of device time.
SELECT vehicle_id,
       to_timestamp(floor(epoch_us(event_time) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10) AS window_end,
       count(*) AS readings,
       avg(engine_load_pct) AS avg_load,
       stddev_samp(engine_load_pct) AS stddev_load,
       max(engine_load_pct) - min(engine_load_pct) AS load_range
FROM telemetry_events
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
