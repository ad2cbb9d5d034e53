-- Each vehicle's most recent reading (ties: record time, event id, speed, load) and its timed readings.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, record_time DESC,
                               event_id DESC NULLS LAST, speed_kmph DESC, engine_load_pct DESC) AS pos,
         count(*) OVER (PARTITION BY vehicle_id) AS rows
  FROM telemetry_events WHERE event_time IS NOT NULL
)
SELECT vehicle_id, event_time, record_time, speed_kmph, engine_load_pct, fuel_level_pct, odometer_km,
       gps.lat AS lat, gps.lon AS lon, dtc_codes, rows
FROM ranked WHERE pos = 1
