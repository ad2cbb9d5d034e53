"""Command line: run one batch job over a data folder and write or show its result.

    spark-submit --py-files roadsense.zip roadsense/cli.py crash_signals /data/telemetry --out /tables/crash_signals
    python -m roadsense --list

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from roadsense.plans import alerts, detection, device, enrich, fleet, ingest

JOBS = {
    "crash_signals": detection.crash_signals,
    "crash_signals_record_time": detection.crash_signals_record_time,
    "motion_features": detection.motion_features_report,
    "engine_load_stats": detection.engine_load_stats_report,
    "engine_signals": detection.engine_signals,
    "engine_signals_record_time": detection.engine_signals_record_time,
    "crash_signals_range": detection.crash_signals_range,
    "engine_signals_range": detection.engine_signals_range,
    "payload_unbatch": ingest.payload_unbatch,
    "telemetry_validate": ingest.telemetry_validate,
    "telemetry_decode": ingest.telemetry_decode,
    "telemetry_ingest": ingest.telemetry_ingest,
    "ingest_receipts": ingest.ingest_receipts,
    "ingest_rejects": ingest.ingest_rejects,
    "payload_error_counts": ingest.payload_error_counts,
    "payload_extra_fields": ingest.payload_extra_fields,
    "telemetry_encode": ingest.telemetry_encode,
    "device_normalize": device.device_normalize,
    "device_ingest": device.device_ingest,
    "device_record_errors": device.device_record_errors,
    "alert_parse": alerts.alert_parse,
    "alert_feed": alerts.alert_feed,
    "alert_parse_failures": alerts.alert_parse_failures,
    "verdict_conformance": alerts.verdict_conformance,
    "alert_severity_counts": alerts.alert_severity_counts,
    "latest_alert_per_vehicle": alerts.latest_alert_per_vehicle,
    "vehicle_alert_history": alerts.vehicle_alert_history,
    "alert_redeliveries": alerts.alert_redeliveries,
    "agent_prompts": enrich.agent_prompts,
    "crash_alerts": enrich.crash_alerts,
    "engine_alerts": enrich.engine_alerts,
    "offline_verdicts": enrich.offline_verdicts,
    "agent_verdict_attempts": enrich.agent_verdict_attempts,
    "alerts_end_to_end": enrich.alerts_end_to_end,
    "alert_reconciliation": enrich.alert_reconciliation,
    "top_crash_vehicles": fleet.top_crash_vehicles,
    "daily_signal_counts": fleet.daily_signal_counts,
    "crash_signal_locations": fleet.crash_signal_locations,
    "crash_signal_context": fleet.crash_signal_context,
    "crash_threshold_sweep": fleet.crash_threshold_sweep,
    "engine_threshold_sweep": fleet.engine_threshold_sweep,
    "speed_delta_histogram": fleet.speed_delta_histogram,
    "engine_instability_rate": fleet.engine_instability_rate,
    "engine_window_dtc_codes": fleet.engine_window_dtc_codes,
    "signal_arrival_lag": fleet.signal_arrival_lag,
    "clock_signal_diff": fleet.clock_signal_diff,
    "late_telemetry_rows": fleet.late_telemetry_rows,
    "implausible_event_times": fleet.implausible_event_times,
    "telemetry_duplicates": fleet.telemetry_duplicates,
    "vehicle_id_anomalies": fleet.vehicle_id_anomalies,
    "reporting_gaps": fleet.reporting_gaps,
    "odometer_regressions": fleet.odometer_regressions,
    "engine_load_quantiles_approx": fleet.engine_load_quantiles_approx,
    "speed_quantiles_approx": fleet.speed_quantiles_approx,
    "ingest_lag_quantiles_approx": fleet.ingest_lag_quantiles_approx,
    "active_vehicles_hourly_approx": fleet.active_vehicles_hourly_approx,
    "top_dtc_codes_approx": fleet.top_dtc_codes_approx,
    "vehicle_latest_state": fleet.vehicle_latest_state,
    "vehicle_daily_summary": fleet.vehicle_daily_summary,
    "dtc_code_counts": fleet.dtc_code_counts,
    "vehicle_dtc_first_seen": fleet.vehicle_dtc_first_seen,
    "vehicle_sessions": fleet.vehicle_sessions,
    "fleet_hourly_load": fleet.fleet_hourly_load,
    "active_vehicles_daily": fleet.active_vehicles_daily,
    "telemetry_archive": fleet.telemetry_archive,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadsense", description="Run a roadsense batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored topics as <table>.parquet")
    parser.add_argument("--out", help="write the result to this new folder as Parquet (default: show 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadsense {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
