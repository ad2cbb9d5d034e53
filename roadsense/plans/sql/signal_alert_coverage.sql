WITH signals AS (
    SELECT 'CRASH' AS kind, vehicle_id, signal_time, CAST(signal_time AS DATE) AS day FROM stored_crash_signals
    UNION ALL
    SELECT 'ENGINE', vehicle_id, window_end, CAST(window_start AS DATE) FROM stored_engine_signals
), alerts AS (
    SELECT 'CRASH' AS kind, vehicle_id, signal_time, alert_json FROM stored_crash_alerts
    UNION ALL
    SELECT 'ENGINE', vehicle_id, window_end, alert_json FROM stored_engine_alerts
), judged AS (
    SELECT s.day, s.kind,
        EXISTS (SELECT 1 FROM alerts a WHERE a.kind = s.kind AND a.vehicle_id = s.vehicle_id AND a.signal_time = s.signal_time) AS known,
        EXISTS (SELECT 1 FROM alerts a WHERE a.kind = s.kind AND a.vehicle_id = s.vehicle_id AND a.signal_time = s.signal_time AND a.alert_json IS NOT NULL) AS alerted
    FROM signals s
)
SELECT day, kind, count(*) AS signals, count(*) FILTER (alerted) AS alerted,
    count(*) FILTER (known AND NOT alerted) AS failed, count(*) FILTER (NOT known) AS missing
FROM judged GROUP BY day, kind
