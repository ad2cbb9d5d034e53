-- Rows a fleet-wide 2 s event-time watermark drops when the topic is read in arrival order.
WITH timed AS (
  SELECT *, max(event_time) OVER (ORDER BY record_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM telemetry_events WHERE event_time IS NOT NULL
)
SELECT vehicle_id, event_id, event_time, record_time, seen - INTERVAL 2 SECOND AS watermark,
       CAST(floor((epoch_us(seen) - 2000000 - epoch_us(event_time)) / 1000) AS BIGINT) AS behind_ms
FROM timed
WHERE seen IS NOT NULL AND event_time < seen - INTERVAL 2 SECOND
