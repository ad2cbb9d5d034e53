-- Per UTC day and kind: signals from telemetry matched against alert records naming them.
WITH readings AS (
  SELECT *, sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z) AS accel_mag
  FROM telemetry_events WHERE event_time IS NOT NULL
), paired AS (
  SELECT *, lag(speed_kmph) OVER w AS prev_speed, lag(event_time) OVER w AS prev_time
  FROM readings
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, event_id NULLS FIRST, speed_kmph, accel_mag NULLS FIRST)
), signals AS (
  SELECT 'CRASH' AS kind, vehicle_id, event_time AS signal_time FROM paired
  WHERE prev_time IS NOT NULL AND event_time - prev_time <= INTERVAL 2 SECOND
    AND (speed_kmph - prev_speed <= -40 OR accel_mag >= 25)
  UNION ALL
  SELECT 'ENGINE', vehicle_id, to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10)
  FROM telemetry_events WHERE event_time IS NOT NULL
  GROUP BY vehicle_id, floor(epoch_us(event_time) / 10000000)
  HAVING stddev_samp(engine_load_pct) > 15 OR max(engine_load_pct) - min(engine_load_pct) > 40
), recs AS (
  SELECT CASE WHEN topic = 'crash_alerts' THEN 'CRASH' ELSE 'ENGINE' END AS kind,
         try_cast(value AS JSON) AS j
  FROM alert_records
), alert_keys AS (
  SELECT kind, j->>'vehicle_id' AS vehicle_id,
         try_cast(coalesce(j->>'signal_time', j->>'window_end') AS TIMESTAMPTZ) AS signal_time
  FROM recs
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'vehicle_id') = 'VARCHAR'
), s AS (
  SELECT kind, vehicle_id, signal_time, count(*) AS n FROM signals GROUP BY ALL
), a AS (
  SELECT kind, vehicle_id, signal_time, count(*) AS n FROM alert_keys
  WHERE vehicle_id IS NOT NULL AND signal_time IS NOT NULL GROUP BY ALL
)
SELECT CAST(coalesce(s.signal_time, a.signal_time) AS DATE) AS day, coalesce(s.kind, a.kind) AS kind,
       sum(coalesce(s.n, 0)) AS signals,
       sum(CASE WHEN a.n IS NOT NULL THEN coalesce(s.n, 0) ELSE 0 END) AS alerted_signals,
       sum(CASE WHEN a.n IS NULL THEN s.n ELSE 0 END) AS unalerted_signals,
       sum(CASE WHEN s.n IS NULL THEN a.n ELSE 0 END) AS orphan_alerts
FROM s FULL OUTER JOIN a ON s.kind = a.kind AND s.vehicle_id = a.vehicle_id AND s.signal_time = a.signal_time
GROUP BY 1, 2
