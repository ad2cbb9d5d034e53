-- Per vehicle: readings, consecutive pairs, pairs at most 2 s apart and the largest gap.
WITH paired AS (
  SELECT vehicle_id, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time)) AS gap_us
  FROM telemetry_events WHERE event_time IS NOT NULL
)
SELECT vehicle_id, count(*) AS events, count(gap_us) AS pairs,
       count(*) FILTER (WHERE gap_us <= 2000000) AS close_pairs,
       CAST(max(floor(gap_us / 1000)) AS BIGINT) AS max_gap_ms
FROM paired GROUP BY vehicle_id
