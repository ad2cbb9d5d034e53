-- Per trouble code: readings listing it, distinct vehicles, first and last record time.
WITH codes AS (
  SELECT vehicle_id, record_time, unnest(list_distinct(dtc_codes)) AS code FROM telemetry_events
)
SELECT code, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM codes GROUP BY code
