-- Driving sessions: a new session starts after more than five minutes without readings.
WITH paired AS (
  SELECT *, lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS prev_time
  FROM telemetry_events WHERE event_time IS NOT NULL
), flagged AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM paired
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings,
       max(speed_kmph) AS max_speed, max(odometer_km) - min(odometer_km) AS distance_km
FROM flagged GROUP BY vehicle_id, session
