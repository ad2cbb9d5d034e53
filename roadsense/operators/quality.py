"""Data-quality reports on the telemetry topic: copies, odd ids, implausible and late times,
coverage gaps, odometer regressions and clock disagreements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense import schemas
from roadsense.config import CrashRules
from roadsense.functions.telemetry import accel_magnitude
from roadsense.functions.time import diff_ms, duration_micros, micros
from roadsense.operators.crash import crash_condition, crash_reason
from roadsense.operators.sequence import running_max, with_close_previous, with_previous


def duplicates(telemetry: DataFrame) -> DataFrame:
    """Groups of rows equal in all seventeen columns (nulls equal, NaN equal to NaN).

    Rows are counted by a hash first, so only those whose hash repeats are compared, and shuffled, whole.
    """
    hashed = telemetry.withColumn("_hash", F.xxhash64(*schemas.TELEMETRY_FIELDS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*schemas.TELEMETRY_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("vehicle_id", "event_id", "event_time", "record_time", "copies")
    )


def with_faults(telemetry: DataFrame, least_speed: float = 0.0, most_speed: float = 254.0) -> DataFrame:
    """Add ``faults``, the sorted list of what makes a row unfit for the detectors; empty for a sound row.

    ID: an empty vehicle id; SPEED: a speed outside the given bounds, or NaN; TIME: a device time that
    ``implausible_times`` reports.
    """
    speed = F.col("speed_kmph")
    odd_speed = (speed < least_speed) | (speed > most_speed) | F.isnan(speed)
    faults = F.array(F.when(F.col("vehicle_id") == "", "ID"), F.when(odd_speed, "SPEED"), F.when(_time_issue("60 seconds", "7 days").isNotNull(), "TIME"))
    return telemetry.withColumn("faults", F.array_compact(faults))


def _time_issue(ahead: str, behind: str) -> Column:
    skew = micros("event_time") - micros("record_time")
    return (
        F.when(F.col("event_time").isNull(), F.lit("NULL"))
        .when(skew > duration_micros(ahead), F.lit("AHEAD"))
        .when(skew < -duration_micros(behind), F.lit("BEHIND"))
    )


def id_anomalies(telemetry: DataFrame) -> DataFrame:
    """Vehicle ids that are empty, padded with white space, or equal to another id ignoring case."""
    per_id = telemetry.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("record_time").alias("first_seen"), F.max("record_time").alias("last_seen")
    )
    norm = F.upper(F.regexp_replace("vehicle_id", r"^\s+|\s+$", ""))
    same_norm = Window.partitionBy("_norm")
    per_id = per_id.withColumn("_norm", norm).withColumn("_ids", F.count(F.lit(1)).over(same_norm))
    issues = F.array_compact(
        F.array(
            F.when(F.col("_ids") > 1, F.lit("CASE_COLLISION")),
            F.when(F.col("vehicle_id") == "", F.lit("EMPTY")),
            F.when(F.col("vehicle_id").rlike(r"^\s|\s$"), F.lit("PADDED")),
        )
    )
    return (
        per_id.withColumn("issues", issues)
        .where(F.size("issues") > 0)
        .select("vehicle_id", "issues", "rows", "first_seen", "last_seen")
    )


def implausible_times(telemetry: DataFrame, ahead: str = "60 seconds", behind: str = "7 days") -> DataFrame:
    """Rows whose device time is missing, more than ``ahead`` after or ``behind`` before arrival."""
    return telemetry.select(
        "vehicle_id", "event_id", "event_time", "record_time", _time_issue(ahead, behind).alias("issue"),
        diff_ms("event_time", "record_time").alias("skew_ms"),
    ).where(F.col("issue").isNotNull())


def plausible_rows(telemetry: DataFrame, ahead: str = "60 seconds", behind: str = "7 days") -> DataFrame:
    """The rows that ``implausible_times`` leaves out."""
    return telemetry.where(_time_issue(ahead, behind).isNull())


def late_rows(telemetry: DataFrame, delay: str = "2 seconds", bucket: str = "1 second") -> DataFrame:
    """Rows a fleet-wide event-time watermark ``delay`` behind would drop, reading in arrival order.

    The watermark of a row is the greatest event time among rows that arrived
    strictly earlier, minus ``delay``. Arrival time is cut into one-second
    buckets: an upload burst lands in few seconds, and the per-bucket summary
    (one row per second of history) is what crosses buckets.
    """
    timed = telemetry.where(F.col("event_time").isNotNull()).withColumn("_et", micros("event_time"))
    seen = running_max(timed, None, "record_time", "_et", "_seen", inclusive=False, bucket=bucket)
    wm = F.timestamp_micros(F.col("_seen") - F.lit(duration_micros(delay)))
    return (
        seen.withColumn("watermark", wm)
        .where(F.col("_seen").isNotNull() & (F.col("event_time") < F.col("watermark")))
        .select(
            "vehicle_id", "event_id", "event_time", "record_time", "watermark",
            diff_ms("watermark", "event_time").alias("behind_ms"),
        )
    )


def reporting_gaps(telemetry: DataFrame, max_gap: str = "2 seconds") -> DataFrame:
    """Per vehicle: readings, consecutive pairs, pairs within ``max_gap`` and the largest gap."""
    timed = telemetry.where(F.col("event_time").isNotNull()).select("vehicle_id", "event_time")
    paired = with_previous(timed, "vehicle_id", "event_time", ["event_time"], ["event_time"])
    gap_us = micros("event_time") - micros("prev_event_time")
    return paired.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("prev_event_time").alias("pairs"),
        F.count_if(gap_us <= duration_micros(max_gap)).alias("close_pairs"),
        F.max(diff_ms("event_time", "prev_event_time")).alias("max_gap_ms"),
    )


def odometer_regressions(telemetry: DataFrame) -> DataFrame:
    """Readings whose odometer is below the vehicle's previous reading (by device time)."""
    rows = telemetry.where(F.col("event_time").isNotNull() & F.col("odometer_km").isNotNull()).select(
        "vehicle_id", "event_id", "event_time", "odometer_km"
    )
    paired = with_previous(rows, "vehicle_id", "event_time", ["event_time", "event_id", "odometer_km"], ["odometer_km"])
    return paired.where(F.col("odometer_km") < F.col("prev_odometer_km")).select(
        "vehicle_id", "event_time", "odometer_km", F.col("prev_odometer_km"),
        (F.col("prev_odometer_km") - F.col("odometer_km")).alias("drop_km"),
    )


def clock_disagreements(telemetry: DataFrame, rules: CrashRules = CrashRules()) -> DataFrame:
    """Rows that raise a crash signal under exactly one clock, device time or broker time.

    Both detectors run in one lineage over the same rows. Rows tied on one clock
    follow the other one, and a row id taken once breaks ties between identical
    copies the same way under both clocks.
    """
    rows = telemetry.withColumn("accel_mag", accel_magnitude("accel")).withColumn("_row", F.monotonically_increasing_id())
    by_event = with_close_previous(
        rows.where(F.col("event_time").isNotNull()), "vehicle_id", "event_time",
        ["event_time", "event_id", "speed_kmph", "accel_mag", "record_time", "_row"], ["speed_kmph", "event_time"], rules.max_gap, prefix="_e_",
    )
    device_rows = by_event.withColumn("prev_speed", F.col("_e_speed_kmph")).withColumn("prev_time", F.col("_e_event_time"))
    device_rows = device_rows.withColumn("speed_delta", F.col("speed_kmph") - F.col("prev_speed"))
    device_rows = device_rows.withColumn(
        "_device", F.when(crash_condition(rules, "event_time"), crash_reason(rules))
    ).drop("prev_speed", "prev_time", "speed_delta", "_e_speed_kmph", "_e_event_time")
    untimed = rows.where(F.col("event_time").isNull()).withColumn("_device", F.lit(None).cast("string"))
    both = device_rows.unionByName(untimed)
    by_record = with_close_previous(
        both, "vehicle_id", "record_time",
        ["record_time", "event_id", "speed_kmph", "accel_mag", "event_time", "_row"], ["speed_kmph", "record_time"], rules.max_gap, prefix="_r_",
    )
    broker = (
        by_record.withColumn("prev_speed", F.col("_r_speed_kmph"))
        .withColumn("prev_time", F.col("_r_record_time"))
        .withColumn("speed_delta", F.col("speed_kmph") - F.col("prev_speed"))
    )
    broker = broker.withColumn("_broker", F.when(crash_condition(rules, "record_time"), crash_reason(rules)))
    only = F.when(F.col("_device").isNotNull() & F.col("_broker").isNull(), F.lit("EVENT_TIME")).when(
        F.col("_device").isNull() & F.col("_broker").isNotNull(), F.lit("RECORD_TIME")
    )
    return (
        broker.withColumn("only", only)
        .where(F.col("only").isNotNull())
        .select(
            "vehicle_id", "event_id", "event_time", "record_time", "only",
            F.when(F.col("only") == "EVENT_TIME", F.col("_device")).otherwise(F.col("_broker")).alias("reason"),
        )
    )
