-- Exact distinct reporting vehicles and readings per UTC day.
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT vehicle_id) AS vehicles, count(*) AS readings
FROM telemetry_events WHERE event_time IS NOT NULL GROUP BY 1
