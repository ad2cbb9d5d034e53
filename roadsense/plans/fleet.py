"""Fleet reports, data-quality checks, tuning sweeps and the day-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roadsense import schemas
from roadsense.config import EngineRules
from roadsense.functions.time import utc_day
from roadsense.operators import coverage, fleet, incidents, investigate, quality, sketches
from roadsense.operators.crash import detect_crashes
from roadsense.operators.engine import detect_engine_instability, engine_load_stats, instability_condition
from roadsense.plans.enrich import reply_verdict
from roadsense.session import new_run_dir
from roadsense.sources import TableStore, read_stored_alerts, read_telemetry
from roadsense.sources.store import complete_parts, matching_paths, write_part


def top_crash_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the most crash signals, ties at the cut kept."""
    return investigate.top_vehicles(detect_crashes(read_telemetry(spark, data_dir)))


def daily_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crash and engine signal counts by reason, with distinct vehicles."""
    t = read_telemetry(spark, data_dir)
    rows = investigate.signal_reason_counts(detect_crashes(t), detect_engine_instability(t))
    return rows.groupBy("day", "kind", "reason").agg(
        F.count(F.lit(1)).alias("signals"), F.countDistinct("vehicle_id").alias("vehicles")
    )


def crash_signal_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash signals with the position, heading and odometer of the raising reading."""
    return investigate.crash_locations(read_telemetry(spark, data_dir))


def crash_signal_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings from 10 s before to 10 s after every crash signal."""
    t = read_telemetry(spark, data_dir)
    return investigate.crash_context(t, detect_crashes(t))


def crash_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash signal counts over a grid of speed-drop and impact thresholds."""
    return investigate.crash_threshold_sweep(read_telemetry(spark, data_dir))


def engine_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstable-window counts over a grid of deviation and range thresholds."""
    return investigate.engine_threshold_sweep(engine_load_stats(read_telemetry(spark, data_dir)))


def speed_delta_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed changes between readings at most 2 s apart, in 5 km/h buckets."""
    return investigate.speed_delta_histogram(read_telemetry(spark, data_dir))


def engine_instability_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: share of its 10-second windows that were unstable."""
    return investigate.instability_rate(engine_load_stats(read_telemetry(spark, data_dir)))


def engine_window_dtc_codes(spark: SparkSession, data_dir: str, rules: EngineRules = EngineRules()) -> DataFrame:
    """Unstable windows with the distinct trouble codes reported inside them."""
    stats = engine_load_stats(read_telemetry(spark, data_dir), rules.time_col, rules.window, investigate.window_code_aggs())
    return stats.where(instability_condition(rules)).select(
        "vehicle_id", "window_start", "window_end", "load_range", "stddev_load",
        F.array_sort(F.array_distinct(F.flatten("_code_lists"))).alias("codes"), "coded_readings",
    )


def engine_warning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a new trouble code follows unstable engine windows, compared with stable ones."""
    return investigate.warning_outcomes(read_telemetry(spark, data_dir))


def signal_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and kind: how long after each signal's time its evidence had arrived."""
    return investigate.signal_arrival_lag(read_telemetry(spark, data_dir))


def clock_signal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows raising a crash signal on only one of the two clocks."""
    return quality.clock_disagreements(read_telemetry(spark, data_dir))


def late_telemetry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a 2-second fleet-wide event-time watermark would drop, reading in arrival order."""
    return quality.late_rows(read_telemetry(spark, data_dir))


def implausible_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing device time, or one far ahead of or behind arrival."""
    return quality.implausible_times(read_telemetry(spark, data_dir))


def telemetry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry records delivered more than once."""
    return quality.duplicates(read_telemetry(spark, data_dir))


def clean_telemetry(telemetry: DataFrame, store: TableStore) -> DataFrame:
    """Store sound rows, each once, as ``telemetry`` and the others with their faults as ``quarantine``; return the sound ones."""
    judged = quality.with_faults(telemetry.select(*schemas.TELEMETRY_FIELDS))
    store.append(judged.where(F.size("faults") == 0).drop("faults").distinct(), "telemetry")
    store.append(judged.where(F.size("faults") > 0), "quarantine")
    return store.read("telemetry", schemas.TELEMETRY_SCHEMA)


def telemetry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """A telemetry history without redelivered records, wrong clocks and sensor glitches."""
    return clean_telemetry(read_telemetry(spark, data_dir), TableStore(spark, new_run_dir(spark, "telemetry_clean")))


def vehicle_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, padded and case-colliding vehicle ids."""
    return quality.id_anomalies(read_telemetry(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: how many consecutive readings are close enough for crash detection."""
    return quality.reporting_gaps(read_telemetry(spark, data_dir))


def odometer_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose odometer went backwards."""
    return quality.odometer_regressions(read_telemetry(spark, data_dir))


def engine_load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of engine load per vehicle."""
    return sketches.engine_load_quantiles(read_telemetry(spark, data_dir))


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile speed per vehicle, exact maximum and count."""
    return sketches.speed_quantiles(read_telemetry(spark, data_dir))


def ingest_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly approximate delivery-lag quantiles."""
    return sketches.ingest_lag_quantiles(read_telemetry(spark, data_dir))


def active_vehicles_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting vehicles per hour."""
    return sketches.active_vehicles_hourly(read_telemetry(spark, data_dir))


def top_dtc_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trouble codes holding at least 1% of all code reports."""
    return sketches.top_codes(read_telemetry(spark, data_dir))


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every vehicle, upserted into a current-state table."""
    store = TableStore(spark, new_run_dir(spark, "vehicle_latest_state"))
    latest = fleet.latest_state(read_telemetry(spark, data_dir))
    upsert_state(store, latest, 0)
    return store.read_latest("vehicle_state").select(*fleet.LATEST_STATE_FIELDS)


def upsert_state(store: TableStore, latest: DataFrame, batch: int, table: str = "vehicle_state") -> None:
    """Merge a batch's per-vehicle state into the stored current-state table.

    Batches are numbered in rising order, and the table's versions carry these numbers. A batch
    that was merged before changes nothing, so its rows are never counted twice.
    """
    merged = store.versions(table)
    if batch in merged:
        return
    if merged and batch < merged[-1]:
        raise ValueError(f"batch {batch} comes too late: batch {merged[-1]} is merged already")
    if merged:
        latest = fleet.merge_state(store.read_latest(table), latest)
    write_part(latest, store.path(table), batch)


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: readings, speeds, distance, crash signals and unstable windows."""
    t = read_telemetry(spark, data_dir)
    return fleet.daily_summary(t, detect_crashes(t), detect_engine_instability(t))


def dtc_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trouble code: readings, vehicles, first and last seen."""
    return fleet.code_counts(read_telemetry(spark, data_dir))


def vehicle_dtc_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and trouble code: first and last seen and readings."""
    return fleet.vehicle_code_first_seen(read_telemetry(spark, data_dir))


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving sessions separated by silences longer than five minutes."""
    return fleet.sessions(read_telemetry(spark, data_dir))


def vehicle_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's crash and engine signals that lie close together, as incidents."""
    t = read_telemetry(spark, data_dir)
    return incidents.vehicle_incidents(detect_crashes(t), detect_engine_instability(t))


def vehicle_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored alerts raised inside each driving session."""
    alerts = reply_verdict(coverage.stored_alerts(*read_stored_alerts(spark, data_dir)), "alert_json")
    return incidents.session_alerts(fleet.sessions(read_telemetry(spark, data_dir)), alerts.withColumnRenamed("signal_time", "alert_time"))


def fleet_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide hourly engine load and speed profile."""
    return fleet.hourly_load(read_telemetry(spark, data_dir))


def active_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct reporting vehicles and readings per day."""
    return fleet.active_vehicles_daily(read_telemetry(spark, data_dir))


def archive_days(telemetry: DataFrame, path: str) -> None:
    """Write telemetry into a table partitioned by the UTC day of record_time.

    Only the days present in ``telemetry`` are replaced, so rewriting a day leaves
    the others untouched and writing the same input twice gives the same table.
    Each call adds a part, and readers take every day from the newest part that
    holds it; nothing is deleted. A large day is split over several tasks and files.
    """
    days = telemetry.select(*schemas.TELEMETRY_FIELDS, utc_day("record_time").alias("day")).hint("rebalance", "day")
    write_part(days, path, 1 + max(complete_parts(telemetry.sparkSession, path), default=-1), ("day",))


ARCHIVE_SCHEMA = StructType(schemas.TELEMETRY_SCHEMA.fields + [StructField("day", DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned archive; an archive with no days yet reads as an empty table."""
    days = {}
    for part in complete_parts(spark, path).values():
        days |= {folder.rpartition("/")[2]: folder for folder in matching_paths(spark, f"{part}/day=*")}
    if not days:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    newest = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(*days.values())
    return newest.select(*schemas.TELEMETRY_FIELDS, "day")


def telemetry_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry topic written to a day-partitioned history table, read back."""
    path = new_run_dir(spark, "telemetry_archive")
    archive_days(read_telemetry(spark, data_dir), path)
    return read_archive(spark, path)
