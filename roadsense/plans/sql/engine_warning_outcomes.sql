-- Windows followed within a horizon by a trouble code that the vehicle had never reported before.
WITH faults AS (
  SELECT vehicle_id, code, min(event_time) AS started
  FROM (SELECT vehicle_id, event_time, unnest(dtc_codes) AS code FROM telemetry_events WHERE event_time IS NOT NULL)
  WHERE code IS NOT NULL
  GROUP BY ALL
), windows AS (
  SELECT vehicle_id,
         make_timestamp((epoch_us(event_time) // 10000000 + 1) * 10000000) AS window_end,
         coalesce(stddev_samp(engine_load_pct) > 15, false)
           OR coalesce(max(engine_load_pct) - min(engine_load_pct) > 40, false) AS unstable
  FROM telemetry_events
  WHERE event_time IS NOT NULL
  GROUP BY ALL
), judged AS (
  SELECT unstable, (SELECT min(started) FROM faults f WHERE f.vehicle_id = w.vehicle_id AND started >= window_end) AS next_fault, window_end
  FROM windows w
)
SELECT h.minutes::INT AS horizon_minutes, u.unstable, count(j.window_end) AS windows,
       count(*) FILTER (next_fault < window_end + to_minutes(h.minutes)) AS followed,
       count(*) FILTER (next_fault < window_end + to_minutes(h.minutes)) / nullif(count(j.window_end), 0) AS rate
FROM (VALUES (1), (10), (60), (1440)) h(minutes)
CROSS JOIN (VALUES (true), (false)) u(unstable)
LEFT JOIN judged j ON j.unstable = u.unstable
GROUP BY ALL
