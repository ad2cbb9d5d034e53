-- Vehicle ids that are empty, padded with white space, or equal to another id ignoring case.
WITH per_id AS (
  SELECT vehicle_id, count(*) AS rows, min(record_time) AS first_seen, max(record_time) AS last_seen,
         upper(regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g')) AS norm
  FROM telemetry_events GROUP BY vehicle_id
), flagged AS (
  SELECT *, count(*) OVER (PARTITION BY norm) AS ids FROM per_id
), issues AS (
  SELECT vehicle_id, rows, first_seen, last_seen,
         list_filter([CASE WHEN ids > 1 THEN 'CASE_COLLISION' END,
                      CASE WHEN vehicle_id = '' THEN 'EMPTY' END,
                      CASE WHEN regexp_matches(vehicle_id, '^\s|\s$') THEN 'PADDED' END], lambda x: x IS NOT NULL) AS issues
  FROM flagged
)
SELECT vehicle_id, issues, rows, first_seen, last_seen FROM issues WHERE len(issues) > 0
