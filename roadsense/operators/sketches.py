"""Approximate dashboard figures: quantiles, distinct counts and heavy hitters.

Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna summary) returns an
actual input value whose rank is within ``1/accuracy`` of the requested rank,
and ``approx_count_distinct`` is HyperLogLog++; both aggregate partially before
the shuffle, so hot groups cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions.time import diff_ms, utc_day, utc_hour

# Rank error of 1/1000 of a group's size, well inside a 1% allowance.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def engine_load_quantiles(telemetry: DataFrame) -> DataFrame:
    q = F.percentile_approx("engine_load_pct", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        telemetry.where(F.col("event_time").isNotNull())
        .groupBy("vehicle_id", utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("vehicle_id", "day", "readings", F.col("_q")[0].alias("p50_load"), F.col("_q")[1].alias("p95_load"))
    )


def speed_quantiles(telemetry: DataFrame) -> DataFrame:
    q = F.percentile_approx("speed_kmph", [0.5, 0.95], QUANTILE_ACCURACY)
    return telemetry.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.max("speed_kmph").alias("max_speed")
    ).select("vehicle_id", "readings", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p95_speed"), "max_speed")


def ingest_lag_quantiles(telemetry: DataFrame) -> DataFrame:
    lag = diff_ms("record_time", "event_time")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        telemetry.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour("record_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "hour", "rows", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"),
            F.col("_q")[2].alias("p99_lag_ms"),
        )
    )


def active_vehicles_hourly(telemetry: DataFrame) -> DataFrame:
    est = F.approx_count_distinct("vehicle_id", DISTINCT_RSD)
    return (
        telemetry.groupBy(utc_hour("record_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), est.alias("_est"))
        .select("hour", "readings", F.least("_est", "readings").alias("vehicles_approx"))
    )


def top_codes(telemetry: DataFrame, share: float = 0.01) -> DataFrame:
    """Trouble codes holding at least ``share`` of all code reports, with their report counts.

    Counts are exact: codes are counted with partial aggregation. The total
    number of reports is one number, computed first by a partial aggregate
    (``size`` of each list, summed) and used as a literal threshold, so no task
    sees the whole code table and nothing is joined.
    """
    listed = F.when(F.col("dtc_codes").isNotNull(), F.size("dtc_codes")).otherwise(F.lit(0))
    total = telemetry.agg(F.sum(listed).alias("n")).first().n or 0
    codes = telemetry.select(F.explode("dtc_codes").alias("code"))
    per_code = codes.groupBy("code").agg(F.count(F.lit(1)).alias("reports_approx"))
    return per_code.where(F.col("reports_approx") >= F.lit(total * share))
