-- Unstable-window counts for a grid of deviation and range thresholds.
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
), grid AS (
  SELECT CAST(s AS DOUBLE) AS max_stddev, CAST(r AS DOUBLE) AS max_range
  FROM (VALUES (10), (12.5), (15), (17.5), (20)) a(s), (VALUES (30), (35), (40), (45), (50)) b(r)
)
SELECT g.max_stddev, g.max_range,
       count(*) FILTER (WHERE w.stddev_load > g.max_stddev OR w.load_range > g.max_range) AS windows,
       count(*) FILTER (WHERE w.stddev_load > g.max_stddev) AS by_stddev,
       count(*) FILTER (WHERE w.load_range > g.max_range) AS by_range
FROM grid g, stats w
GROUP BY 1, 2
