"""Continuous crash and engine detectors with an event-time watermark.

Crash detection needs each reading's predecessor, and Spark has no ``lag`` on
streams. The detector only ever judges a predecessor at most ``max_gap`` (G)
older, so a bounded look-back is exact: readings are grouped per vehicle into
windows of length 2G sliding by G. A reading at time t lies in the second half
of exactly one window, and that window holds every reading of the vehicle from
t - G to t, so its predecessor is there whenever it is close enough to matter.
Each window is sorted and paired inside the JVM, emitted once the watermark
passes its end, and then dropped from state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.config import HARD_DECEL, IMPACT_SPIKE, CrashRules, EngineRules
from roadsense.functions.telemetry import accel_magnitude
from roadsense.functions.time import duration_micros
from roadsense.operators.engine import engine_load_stats, signals_from_stats


def _interval(us: int) -> str:
    return f"{us} microseconds"


def stream_crash_signals(events: DataFrame, rules: CrashRules = CrashRules(), delay: str = "2 seconds") -> DataFrame:
    """Crash signals from a telemetry stream; same columns and rules as the batch detector."""
    t = rules.time_col
    gap = duration_micros(rules.max_gap)
    rows = (
        events.where(F.col(t).isNotNull())
        .withColumn("accel_mag", accel_magnitude("accel"))
        .withWatermark(t, delay)
    )
    reading = F.struct(
        F.col(t).alias("t"), F.col("event_id").alias("event_id"), F.col("speed_kmph").alias("speed"),
        F.col("accel_mag").alias("mag"),
    )
    windows = rows.groupBy("vehicle_id", F.window(t, _interval(2 * gap), _interval(gap)).alias("w")).agg(
        F.array_sort(F.collect_list(reading)).alias("rs")
    )
    paired = F.transform(
        F.col("rs"), lambda r, i: F.struct(r.alias("cur"), F.when(i > 0, F.element_at(F.col("rs"), i)).alias("prev"))
    )
    second_half = F.filter(
        paired, lambda p: F.unix_micros(p["cur"]["t"]) >= F.unix_micros(F.col("w.start")) + F.lit(gap)
    )
    exploded = windows.select("vehicle_id", F.explode(second_half).alias("p"))
    cur, prev = F.col("p.cur"), F.col("p.prev")
    delta = cur["speed"] - prev["speed"]
    close = prev.isNotNull() & ((F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) <= F.lit(gap))
    hit = close & ((delta <= -rules.speed_drop) | (cur["mag"] >= rules.impact))
    return exploded.where(hit).select(
        "vehicle_id",
        cur["t"].alias("signal_time"),
        cur["speed"].alias("speed_kmph"),
        prev["speed"].alias("prev_speed"),
        delta.alias("speed_delta"),
        cur["mag"].alias("accel_mag"),
        F.when(delta <= -rules.speed_drop, F.lit(HARD_DECEL)).otherwise(F.lit(IMPACT_SPIKE)).alias("reason"),
    )


def stream_engine_stats(events: DataFrame, rules: EngineRules = EngineRules(), delay: str = "2 seconds") -> DataFrame:
    """Window statistics, each emitted once when the watermark passes the window's end."""
    rows = events.where(F.col(rules.time_col).isNotNull()).withWatermark(rules.time_col, delay)
    return engine_load_stats(rows, rules.time_col, rules.window)


def stream_engine_signals(events: DataFrame, rules: EngineRules = EngineRules(), delay: str = "2 seconds") -> DataFrame:
    """Unstable windows from a telemetry stream; same columns and rules as the batch detector."""
    return signals_from_stats(stream_engine_stats(events, rules, delay), rules)
