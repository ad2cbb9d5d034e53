-- Readings whose odometer is below the vehicle's previous reading.
WITH paired AS (
  SELECT vehicle_id, event_time, odometer_km,
         lag(odometer_km) OVER (PARTITION BY vehicle_id ORDER BY event_time, event_id NULLS FIRST, odometer_km) AS prev_odometer_km
  FROM telemetry_events WHERE event_time IS NOT NULL AND odometer_km IS NOT NULL
)
SELECT vehicle_id, event_time, odometer_km, prev_odometer_km, prev_odometer_km - odometer_km AS drop_km
FROM paired WHERE odometer_km < prev_odometer_km
