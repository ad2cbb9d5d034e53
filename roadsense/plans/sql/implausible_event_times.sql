-- Rows with a missing device time, or one over 60 s ahead of or 7 days behind arrival.
SELECT vehicle_id, event_id, event_time, record_time,
       CASE WHEN event_time IS NULL THEN 'NULL'
            WHEN epoch_us(event_time) - epoch_us(record_time) > 60000000 THEN 'AHEAD'
            ELSE 'BEHIND' END AS issue,
       CAST(floor((epoch_us(event_time) - epoch_us(record_time)) / 1000) AS BIGINT) AS skew_ms
FROM telemetry_events
WHERE event_time IS NULL
   OR epoch_us(event_time) - epoch_us(record_time) > 60000000
   OR epoch_us(event_time) - epoch_us(record_time) < -604800000000
