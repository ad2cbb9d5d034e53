-- Every telemetry row with the UTC day of its arrival.
SELECT *, CAST(record_time AS DATE) AS day FROM telemetry_events
