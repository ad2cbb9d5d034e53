-- Groups of telemetry rows equal in every column, delivered more than once.
SELECT vehicle_id, event_id, event_time, record_time, count(*) AS copies
FROM telemetry_events
GROUP BY vehicle_id, event_id, event_time, record_time, speed_kmph, engine_rpm, engine_load_pct,
         throttle_pct, coolant_temp_c, intake_air_temp_c, maf_gps, fuel_level_pct, battery_voltage,
         odometer_km, dtc_codes, accel, gps
HAVING count(*) > 1
