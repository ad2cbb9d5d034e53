"""Engine-load statistics per vehicle and tumbling window, and the instability detector.

Windows are half-open, aligned to the Unix epoch and cut on the chosen clock.
Every aggregate (count, mean, sample deviation, max, min) merges, so Spark
aggregates partially before the shuffle and a hot vehicle id is spread over its
windows rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.config import ENGINE_LOAD_INSTABILITY, EngineRules
from roadsense.functions.time import duration_micros, time_bucket


def engine_load_stats(
    telemetry: DataFrame, time_col: str = "event_time", window: str = "10 seconds", extra_aggs: list | None = None
) -> DataFrame:
    """vehicle_id, window_start, window_end, readings, avg_load, stddev_load, load_range.

    Batch input groups by the window's epoch number (one long per row); a stream
    groups by Spark's window struct, which its watermark needs to close windows.
    """
    load = F.col("engine_load_pct")
    aggs = [
        F.count(F.lit(1)).alias("readings"),
        F.avg(load).alias("avg_load"),
        F.stddev_samp(load).alias("stddev_load"),
        (F.max(load) - F.min(load)).alias("load_range"),
        *(extra_aggs or []),
    ]
    timed = telemetry.where(F.col(time_col).isNotNull())
    if telemetry.isStreaming:
        stats = timed.groupBy("vehicle_id", F.window(time_col, window).alias("w")).agg(*aggs)
        start, end = F.col("w.start"), F.col("w.end")
        drop = ("vehicle_id", "w")
    else:
        width = duration_micros(window)
        stats = timed.groupBy("vehicle_id", time_bucket(time_col, width).alias("_w")).agg(*aggs)
        start = F.timestamp_micros(F.col("_w") * F.lit(width))
        end = F.timestamp_micros((F.col("_w") + 1) * F.lit(width))
        drop = ("vehicle_id", "_w")
    return stats.select(
        "vehicle_id",
        start.alias("window_start"),
        end.alias("window_end"),
        *[c for c in stats.columns if c not in drop],
    )


def instability_condition(rules: EngineRules = EngineRules()):
    """Strict thresholds on deviation or range; a null deviation fails its test."""
    return (F.col("stddev_load") > rules.max_stddev) | (F.col("load_range") > rules.max_range)


def detect_engine_instability(telemetry: DataFrame, rules: EngineRules = EngineRules()) -> DataFrame:
    """Engine signals: vehicle_id, window_start, window_end, avg_load, stddev_load, load_range, reason."""
    stats = engine_load_stats(telemetry, rules.time_col, rules.window)
    return signals_from_stats(stats, rules)


def signals_from_stats(stats: DataFrame, rules: EngineRules = EngineRules()) -> DataFrame:
    return stats.where(instability_condition(rules)).select(
        "vehicle_id",
        "window_start",
        "window_end",
        "avg_load",
        "stddev_load",
        "load_range",
        F.lit(ENGINE_LOAD_INSTABILITY).alias("reason"),
    )
