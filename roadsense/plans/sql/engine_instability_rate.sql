-- Per vehicle: windows, unstable windows and their share.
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
)
SELECT vehicle_id, count(*) AS windows,
       count(*) FILTER (WHERE stddev_load > 15 OR load_range > 40) AS unstable_windows,
       (count(*) FILTER (WHERE stddev_load > 15 OR load_range > 40)) / count(*) AS unstable_share
FROM stats GROUP BY vehicle_id
