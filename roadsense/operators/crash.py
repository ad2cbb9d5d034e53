"""Crash detection: a sudden speed drop or an impact spike between consecutive readings.

A reading is compared with the reading immediately before it for the same
vehicle id (compared exactly), in time order with ties broken by ``event_id``
(nulls first), then speed, then acceleration magnitude (nulls first). It raises
a signal when that predecessor is at most ``max_gap`` older and either the
speed fell by ``speed_drop`` or more, or the magnitude reached ``impact``.
Nothing is filtered before pairing, so repeated rows each fire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.config import HARD_DECEL, IMPACT_SPIKE, CrashRules
from roadsense.functions.telemetry import accel_magnitude
from roadsense.functions.time import diff_ms, duration_micros, micros
from roadsense.operators.sequence import with_close_previous, with_previous


def motion_features(telemetry: DataFrame, time_col: str = "event_time", bucket: str | None = None) -> DataFrame:
    """Per reading with a known time: previous speed and time, speed change, gap and magnitude.

    Output columns: vehicle_id, event_id, <time_col>, speed_kmph, prev_speed,
    speed_delta, gap_ms, accel_mag, prev_time, plus any other input columns kept.
    """
    df = telemetry.where(F.col(time_col).isNotNull()).withColumn("accel_mag", accel_magnitude("accel"))
    kwargs = {"bucket": bucket} if bucket else {}
    df = with_previous(
        df,
        key="vehicle_id",
        time_col=time_col,
        order=[time_col, "event_id", "speed_kmph", "accel_mag"],
        carry=["speed_kmph", time_col],
        **kwargs,
    )
    return (
        df.withColumnRenamed("prev_speed_kmph", "prev_speed")
        .withColumnRenamed(f"prev_{time_col}", "prev_time")
        .withColumn("speed_delta", F.col("speed_kmph") - F.col("prev_speed"))
        .withColumn("gap_ms", diff_ms(time_col, "prev_time"))
    )


def close_pairs(telemetry: DataFrame, max_gap: str = "2 seconds", time_col: str = "event_time") -> DataFrame:
    """Like ``motion_features``, but the predecessor is only exact when at most ``max_gap`` older.

    Enough for everything that judges close pairs only (the detector, the
    threshold sweep), and cheaper: one shuffle and no join.
    """
    df = telemetry.where(F.col(time_col).isNotNull()).withColumn("accel_mag", accel_magnitude("accel"))
    df = with_close_previous(
        df,
        key="vehicle_id",
        time_col=time_col,
        order=[time_col, "event_id", "speed_kmph", "accel_mag"],
        carry=["speed_kmph", time_col],
        max_gap=max_gap,
    )
    return (
        df.withColumnRenamed("prev_speed_kmph", "prev_speed")
        .withColumnRenamed(f"prev_{time_col}", "prev_time")
        .withColumn("speed_delta", F.col("speed_kmph") - F.col("prev_speed"))
    )


def crash_condition(rules: CrashRules, time_col: str | None = None):
    """The guard and both thresholds as one boolean column over ``motion_features`` output."""
    t = time_col or rules.time_col
    gap_ok = F.col("prev_time").isNotNull() & (
        (micros(t) - micros("prev_time")) <= F.lit(duration_micros(rules.max_gap))
    )
    return gap_ok & ((F.col("speed_delta") <= -rules.speed_drop) | (F.col("accel_mag") >= rules.impact))


def crash_reason(rules: CrashRules):
    """``HARD_DECEL`` wins when both thresholds hold."""
    return F.when(F.col("speed_delta") <= -rules.speed_drop, F.lit(HARD_DECEL)).otherwise(F.lit(IMPACT_SPIKE))


def detect_crashes(telemetry: DataFrame, rules: CrashRules = CrashRules(), keep: list[str] | None = None) -> DataFrame:
    """Crash signals: vehicle_id, signal_time, speed_kmph, prev_speed, speed_delta, accel_mag, reason.

    ``keep`` names extra input columns of the raising reading to carry along.
    """
    t = rules.time_col
    features = close_pairs(telemetry, rules.max_gap, time_col=t)
    signals = features.where(crash_condition(rules, t))
    return signals.select(
        "vehicle_id",
        F.col(t).alias("signal_time"),
        "speed_kmph",
        "prev_speed",
        "speed_delta",
        "accel_mag",
        crash_reason(rules).alias("reason"),
        *(keep or []),
    )
