"""Crash and engine detector jobs over the telemetry history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense import schemas
from roadsense.config import CRASH, ENGINE, CrashRules, EngineRules
from roadsense.functions.time import MICROS_PER_DAY, duration_micros
from roadsense.operators.crash import detect_crashes, motion_features
from roadsense.operators.engine import detect_engine_instability, engine_load_stats
from roadsense.operators.ingest import check_payloads, event_records
from roadsense.session import new_run_dir
from roadsense.sources import TableStore, read_ingest_payloads, read_telemetry
from roadsense.sources.kafka import telemetry_from_records
from roadsense.sources.records import FolderTopic
from roadsense.sources.store import TimeRange


def store_crash_signals(store: TableStore, signals: DataFrame) -> DataFrame:
    """Append signals to the store's crash signal table and return the stored rows."""
    store.append(signals.select(*schemas.CRASH_SIGNAL_FIELDS), "crash_signals")
    return store.read("crash_signals", schemas.CRASH_SIGNAL_SCHEMA)


def store_engine_signals(store: TableStore, signals: DataFrame) -> DataFrame:
    """Append signals to the store's engine signal table and return the stored rows."""
    store.append(signals.select(*schemas.ENGINE_SIGNAL_FIELDS), "engine_signals")
    return store.read("engine_signals", schemas.ENGINE_SIGNAL_SCHEMA)


def crash_signals(spark: SparkSession, data_dir: str, rules: CrashRules = CrashRules()) -> DataFrame:
    """Crash signals on device time, appended to a crash signal table."""
    store = TableStore(spark, new_run_dir(spark, "crash_signals"))
    return store_crash_signals(store, detect_crashes(read_telemetry(spark, data_dir), rules))


def signals_on_topic(topic, store: TableStore, crash: CrashRules = CrashRules(), engine: EngineRules = EngineRules()) -> DataFrame:
    """Read a telemetry topic from its first record, store the signals of both detectors, and return them.

    ``topic`` has a ``read`` method, as ``sources.records.FolderTopic`` and ``sources.kafka.KafkaTopic`` do.
    """
    telemetry = telemetry_from_records(topic.read())
    found = store_crash_signals(store, detect_crashes(telemetry, crash)).select(
        F.lit(CRASH).alias("kind"), "vehicle_id", "signal_time", "reason", "speed_delta", "accel_mag",
        F.lit(None).cast("double").alias("stddev_load"), F.lit(None).cast("double").alias("load_range"),
    )
    unstable = store_engine_signals(store, detect_engine_instability(telemetry, engine)).select(
        F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_end").alias("signal_time"), "reason",
        F.lit(None).cast("double").alias("speed_delta"), F.lit(None).cast("double").alias("accel_mag"), "stddev_load", "load_range",
    )
    return found.unionByName(unstable)


def topic_signals(spark: SparkSession, data_dir: str, topic=None) -> DataFrame:
    """Request bodies through the telemetry topic to both detectors; without a ``topic`` the records go to a folder."""
    store = TableStore(spark, new_run_dir(spark, "topic_signals"))
    topic = topic or FolderTopic(spark, store.path("vehicle_telemetry"))
    topic.write(event_records(check_payloads(read_ingest_payloads(spark, data_dir))).select("key", "value"))
    return signals_on_topic(topic, store)


def crash_signals_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash signals on the broker clock (arrival time)."""
    return crash_signals(spark, data_dir, CrashRules(time_col="record_time"))


def motion_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: previous speed, speed change, gap in ms and acceleration magnitude."""
    features = motion_features(read_telemetry(spark, data_dir))
    return features.select(
        "vehicle_id", "event_id", "event_time", "speed_kmph", "prev_speed", "speed_delta", "gap_ms", "accel_mag"
    )


def engine_load_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statistics for every vehicle and 10-second window."""
    return engine_load_stats(read_telemetry(spark, data_dir))


def engine_signals(spark: SparkSession, data_dir: str, rules: EngineRules = EngineRules()) -> DataFrame:
    """Unstable engine windows on device time, appended to an engine signal table."""
    store = TableStore(spark, new_run_dir(spark, "engine_signals"))
    return store_engine_signals(store, detect_engine_instability(read_telemetry(spark, data_dir), rules))


def engine_signals_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstable engine windows cut on the broker clock."""
    return engine_signals(spark, data_dir, EngineRules(time_col="record_time"))


def history_span(spark: SparkSession, data_dir: str):
    """The second UTC day of recorded history, as an aware [start, end): the default backfill range."""
    day = read_telemetry(spark, data_dir).agg(F.floor(F.min(F.unix_micros("record_time")) / MICROS_PER_DAY).alias("d")).first().d
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start = epoch + dt.timedelta(days=(day if day is not None else 0) + 1)
    return start, start + dt.timedelta(days=1)


def _prune_days(telemetry: DataFrame, time_col: str, start, end) -> DataFrame:
    """On the archive (partitioned by the UTC day of record_time), restrict a broker-clock range to its days."""
    if time_col != "record_time" or "day" not in telemetry.columns:
        return telemetry
    first = start.astimezone(dt.timezone.utc).date() if start.tzinfo else start.date()
    last = end.astimezone(dt.timezone.utc).date() if end.tzinfo else end.date()
    return telemetry.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))


def backfill_crash_signals(telemetry: DataFrame, start, end, rules: CrashRules = CrashRules()) -> DataFrame:
    """Exactly the crash signals of ``[start, end)``, reading only that range plus ``max_gap`` before it.

    A predecessor more than ``max_gap`` older cannot raise a signal, so readings
    before ``start - max_gap`` are never needed; the time filter reaches the
    Parquet scan.
    """
    t = rules.time_col
    lead = dt.timedelta(microseconds=duration_micros(rules.max_gap))
    scoped = _prune_days(telemetry.where((F.col(t) >= F.lit(start - lead)) & (F.col(t) < F.lit(end))), t, start - lead, end)
    signals = detect_crashes(scoped, rules)
    return signals.where(F.col("signal_time") >= F.lit(start))


def backfill_engine_signals(telemetry: DataFrame, start, end, rules: EngineRules = EngineRules()) -> DataFrame:
    """Exactly the engine signals whose window starts in ``[start, end)`` (multiples of the window)."""
    t = rules.time_col
    scoped = _prune_days(telemetry.where((F.col(t) >= F.lit(start)) & (F.col(t) < F.lit(end))), t, start, end)
    return detect_engine_instability(scoped, rules)


def replace_range(store: TableStore, table: str, rows: DataFrame, time_col: str, start, end) -> None:
    """Swap the rows of ``[start, end)`` in a signal table for ``rows``; only these are written."""
    span = rows.sparkSession.range(1).select(F.unix_micros(F.lit(start).cast("timestamp")), F.unix_micros(F.lit(end).cast("timestamp"))).first()
    store.replace(rows, table, TimeRange(time_col, *span))


def _bounds(spark: SparkSession, data_dir: str, start, end) -> tuple:
    """The given range; a missing bound is that of the second day of history."""
    if start is not None and end is not None:
        return start, end
    first, last = history_span(spark, data_dir)
    start, end = start if start is not None else first, end if end is not None else last
    if start >= end:
        raise ValueError(f"the range from {start} to {end} is empty; give both bounds")
    return start, end


def crash_signals_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Backfill crash signals for one time range (by default the second day of history)."""
    start, end = _bounds(spark, data_dir, start, end)
    store = TableStore(spark, new_run_dir(spark, "crash_signals_range"))
    rows = backfill_crash_signals(read_telemetry(spark, data_dir), start, end)
    replace_range(store, "crash_signals", rows, "signal_time", start, end)
    stored = store.read("crash_signals", schemas.CRASH_SIGNAL_SCHEMA)
    return stored.where((F.col("signal_time") >= F.lit(start)) & (F.col("signal_time") < F.lit(end)))


def engine_signals_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Backfill engine signals for one time range (by default the second day of history)."""
    start, end = _bounds(spark, data_dir, start, end)
    store = TableStore(spark, new_run_dir(spark, "engine_signals_range"))
    rows = backfill_engine_signals(read_telemetry(spark, data_dir), start, end)
    replace_range(store, "engine_signals", rows, "window_start", start, end)
    stored = store.read("engine_signals", schemas.ENGINE_SIGNAL_SCHEMA)
    return stored.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
