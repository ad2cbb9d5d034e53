"""Fleet reports over the telemetry history: current state, daily and hourly figures,
driving sessions and trouble codes.

All of them are aggregations that merge partially before the shuffle, or use
the bucketed sequence operators, so a hot vehicle id never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.time import duration_micros, micros, utc_day, utc_hour
from roadsense.operators.sequence import with_close_previous

LATEST_STATE_FIELDS = [
    "vehicle_id", "event_time", "record_time", "speed_kmph", "engine_load_pct", "fuel_level_pct", "odometer_km",
    "lat", "lon", "dtc_codes", "rows",
]


def _winner_order():
    # Greatest event time wins; ties to record time, event id (null lowest), speed, then load.
    return F.struct("event_time", "record_time", "event_id", "speed_kmph", "engine_load_pct")


def latest_state(telemetry: DataFrame) -> DataFrame:
    """One row per vehicle: its latest reading's figures and its number of timed readings."""
    cands = telemetry.where(F.col("event_time").isNotNull())
    state = F.struct(
        "event_time", "record_time", "speed_kmph", "engine_load_pct", "fuel_level_pct", "odometer_km",
        F.col("gps.lat").alias("lat"), F.col("gps.lon").alias("lon"), "dtc_codes",
        F.struct("event_time", "record_time", "event_id", "speed_kmph", "engine_load_pct").alias("_order"),
    )
    return (
        cands.groupBy("vehicle_id")
        .agg(F.max_by(state, _winner_order()).alias("s"), F.count(F.lit(1)).alias("rows"))
        .select("vehicle_id", "s.*", "rows")
    )


def merge_state(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: combine a stored state table with a new batch's state, keeping each vehicle's winner.

    Both inputs carry the ``_order`` struct; row counts add up.
    """
    both = current.unionByName(latest)
    cols = [c for c in both.columns if c not in ("vehicle_id", "rows")]
    return (
        both.groupBy("vehicle_id")
        .agg(F.max_by(F.struct(*cols), F.col("_order")).alias("s"), F.sum("rows").alias("rows"))
        .select("vehicle_id", "s.*", "rows")
    )


def daily_summary(telemetry: DataFrame, crash_signals: DataFrame, engine_signals: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, speed, distance, crash signals and unstable windows."""
    readings = (
        telemetry.where(F.col("event_time").isNotNull())
        .groupBy("vehicle_id", utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("speed_kmph").alias("max_speed"),
            F.avg("speed_kmph").alias("avg_speed"),
            (F.max("odometer_km") - F.min("odometer_km")).alias("distance_km"),
        )
    )
    crashes = crash_signals.groupBy("vehicle_id", utc_day("signal_time").alias("day")).agg(
        F.count(F.lit(1)).alias("crash_signals")
    )
    unstable = engine_signals.groupBy("vehicle_id", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("unstable_windows")
    )
    out = readings.join(crashes, ["vehicle_id", "day"], "left").join(unstable, ["vehicle_id", "day"], "left")
    return out.select(
        "vehicle_id", "day", "readings", "max_speed", "avg_speed", "distance_km",
        F.coalesce("crash_signals", F.lit(0)).cast("bigint").alias("crash_signals"),
        F.coalesce("unstable_windows", F.lit(0)).cast("bigint").alias("unstable_windows"),
    )


def sessions(telemetry: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Driving sessions per vehicle: a new one starts after a silence longer than ``gap``."""
    timed = telemetry.where(F.col("event_time").isNotNull()).select("vehicle_id", "event_time", "speed_kmph", "odometer_km")
    # A reading starts a session exactly when no reading lies within ``gap`` before it, so the
    # predecessor is only needed when it is that close: the halo lookup suffices (no join).
    paired = with_close_previous(timed, "vehicle_id", "event_time", ["event_time"], ["event_time"], gap, bucket="1 hour", keep_bucket=True)
    starts = paired.withColumn(
        "_start",
        F.when(
            F.col("prev_event_time").isNull()
            | ((micros("event_time") - micros("prev_event_time")) > F.lit(duration_micros(gap))),
            F.col("event_time"),
        ),
    )
    # Each hour sums up its own stretches; what comes before its first start goes on with an earlier session.
    so_far = Window.partitionBy("vehicle_id", "_bucket").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = starts.withColumn("_start", F.max("_start").over(so_far)).groupBy("vehicle_id", "_bucket", "_start").agg(
        F.max("event_time").alias("_end"), F.count(F.lit(1)).alias("_readings"), F.max("speed_kmph").alias("_speed"),
        F.max("odometer_km").alias("_high"), F.min("odometer_km").alias("_low"),
    )
    earlier = Window.partitionBy("vehicle_id").orderBy("_bucket", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stretches.withColumn("session_start", F.max("_start").over(earlier)).groupBy("vehicle_id", "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("_readings").alias("readings"),
        F.max("_speed").alias("max_speed"),
        (F.max("_high") - F.min("_low")).alias("distance_km"),
    )


def hourly_load(telemetry: DataFrame) -> DataFrame:
    """Fleet-wide hourly readings, vehicles, engine-load mean and deviation, and mean speed."""
    return (
        telemetry.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("vehicle_id").alias("vehicles"),
            F.avg("engine_load_pct").alias("avg_load"),
            F.stddev_samp("engine_load_pct").alias("stddev_load"),
            F.avg("speed_kmph").alias("avg_speed"),
        )
    )


def active_vehicles_daily(telemetry: DataFrame) -> DataFrame:
    """Exact distinct vehicles and readings per UTC day."""
    return (
        telemetry.where(F.col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("readings"))
    )


def _code_rows(telemetry: DataFrame) -> DataFrame:
    # Each row lists a code once, even if the device repeats it.
    return telemetry.select("vehicle_id", "record_time", F.explode(F.array_distinct("dtc_codes")).alias("code"))


def code_counts(telemetry: DataFrame) -> DataFrame:
    """Per trouble code: readings listing it, distinct vehicles, first and last record time."""
    return _code_rows(telemetry).groupBy("code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )


def vehicle_code_first_seen(telemetry: DataFrame) -> DataFrame:
    """Per vehicle and trouble code: first and last record time and readings listing it."""
    return _code_rows(telemetry).groupBy("vehicle_id", "code").agg(
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )
