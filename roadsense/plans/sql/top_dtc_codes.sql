-- Trouble codes holding at least 1% of all code reports, with their exact report counts.
WITH per_code AS (
  SELECT code, count(*) AS reports_approx FROM (SELECT unnest(dtc_codes) AS code FROM telemetry_events) GROUP BY code
)
SELECT code, reports_approx FROM per_code
WHERE reports_approx >= 0.01 * (SELECT sum(reports_approx) FROM per_code)
