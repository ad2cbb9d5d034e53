-- Per vehicle and trouble code: first and last record time and readings listing it.
WITH codes AS (
  SELECT vehicle_id, record_time, unnest(list_distinct(dtc_codes)) AS code FROM telemetry_events
)
SELECT vehicle_id, code, min(record_time) AS first_seen, max(record_time) AS last_seen, count(*) AS readings
FROM codes GROUP BY vehicle_id, code
