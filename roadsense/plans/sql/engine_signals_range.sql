-- Engine signals whose window starts on the second UTC day of recorded history.
WITH stats AS (
  SELECT vehicle_id,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10) AS window_start,
         to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10) AS window_end,
         count(*) AS readings,
         avg(engine_load_pct) AS avg_load,
         stddev_samp(engine_load_pct) AS stddev_load,
         max(engine_load_pct) - min(engine_load_pct) AS load_range,
         list_sort(list_distinct(flatten(list(dtc_codes)))) AS codes,
         count(*) FILTER (WHERE len(dtc_codes) > 0) AS coded_readings
  FROM telemetry_events
  WHERE event_time IS NOT NULL
  GROUP BY 1, 2, 3
), engine AS (
  SELECT * FROM stats WHERE stddev_load > 15 OR load_range > 40
), span AS (
  SELECT date_trunc('day', min(record_time)) + INTERVAL 1 DAY AS s FROM telemetry_events
)
SELECT vehicle_id, window_start, window_end, avg_load, stddev_load, load_range, 'ENGINE_LOAD_INSTABILITY' AS reason
FROM engine, span WHERE window_start >= span.s AND window_start < span.s + INTERVAL 1 DAY
