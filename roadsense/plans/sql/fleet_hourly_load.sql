-- Fleet-wide hourly readings, vehicles, engine-load mean and deviation, and mean speed.
SELECT date_trunc('hour', event_time) AS hour, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       avg(engine_load_pct) AS avg_load, stddev_samp(engine_load_pct) AS stddev_load, avg(speed_kmph) AS avg_speed
FROM telemetry_events WHERE event_time IS NOT NULL GROUP BY 1
