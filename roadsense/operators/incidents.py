"""Signals and alerts seen over a vehicle's time: incidents of several signals, and alerts by driving session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.config import CRASH, ENGINE
from roadsense.functions.time import duration_micros, micros, time_bucket
from roadsense.operators.sequence import running_max
from roadsense.session import cut_lineage

SLICE = "1 hour"


def vehicle_incidents(crash_signals: DataFrame, engine_signals: DataFrame, quiet: str = "60 seconds") -> DataFrame:
    """Signals of a vehicle with at most ``quiet`` between them, directly or through others, as one incident.

    A crash signal is an instant, an engine signal lasts for its window. A signal begins an incident
    when everything that began before it has ended more than ``quiet`` earlier. The latest end so far
    is carried from one time bucket to the next, so a long window still reaches signals after shorter
    ones, and no task needs all signals of a vehicle id.
    """
    none = F.lit(None).cast("double")
    crash = crash_signals.select(
        F.lit(CRASH).alias("kind"), "vehicle_id", F.col("signal_time").alias("begins"), micros("signal_time").alias("ends"),
        "speed_delta", "accel_mag", none.alias("load_range"),
    )
    engine = engine_signals.select(
        F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_start").alias("begins"), micros("window_end").alias("ends"),
        none.alias("speed_delta"), none.alias("accel_mag"), "load_range",
    )
    # Signals are few and costly to find, and a running maximum reads its rows several times: they are stored first.
    signals = cut_lineage(crash.unionByName(engine))
    seen = running_max(signals, "vehicle_id", "begins", "ends", "ended", inclusive=False, bucket=SLICE)
    alone = F.col("ended").isNull() | (micros("begins") - F.col("ended") > duration_micros(quiet))
    firsts = cut_lineage(seen.withColumn("first", F.when(alone, micros("begins"))))
    placed = running_max(firsts, "vehicle_id", "begins", "first", "incident", bucket=SLICE)
    return placed.groupBy("vehicle_id", "incident").agg(
        F.timestamp_micros(F.min(micros("begins"))).alias("incident_start"),
        F.timestamp_micros(F.max("ends")).alias("incident_end"),
        F.count_if(F.col("kind") == CRASH).alias("crash_signals"),
        F.count_if(F.col("kind") == ENGINE).alias("engine_signals"),
        F.min("speed_delta").alias("min_speed_delta"),
        F.max("accel_mag").alias("max_accel_mag"),
        F.max("load_range").alias("max_load_range"),
    ).drop("incident")


def session_alerts(sessions: DataFrame, alerts: DataFrame, window: str = "10 seconds") -> DataFrame:
    """The alerts raised inside each driving session, for sessions that have any.

    alerts: kind, vehicle_id, alert_time, severity, explanation and recommended_action. A crash alert
    is inside from the session's start to its end; an engine alert, named by its window's end, when the
    window and the session overlap. Sessions of any length are cut into hours, so alerts meet them in an
    equi-join on vehicle and hour.
    """
    hour = duration_micros(SLICE)
    after = micros("session_end") + duration_micros(window)
    hours = F.sequence(time_bucket("session_start", hour), F.floor(after / hour).cast("bigint"))
    cut = sessions.select("vehicle_id", "session_start", "session_end", F.explode(hours).alias("hour"))
    at, start, end = (micros(c) for c in ("alert_time", "session_start", "session_end"))
    crash_inside = (F.col("kind") == CRASH) & (at >= start) & (at <= end)
    engine_inside = (F.col("kind") == ENGINE) & (at > start) & (at - duration_micros(window) <= end)
    met = cut.join(alerts.withColumn("hour", time_bucket("alert_time", hour)), ["vehicle_id", "hour"]).where(crash_inside | engine_inside)
    alert = F.struct("alert_time", "kind", "severity", "explanation", "recommended_action")
    return met.groupBy("vehicle_id", "session_start", "session_end").agg(
        F.count_if(F.col("kind") == CRASH).alias("crash_alerts"),
        F.count_if(F.col("kind") == ENGINE).alias("engine_alerts"),
        F.array_sort(F.collect_list(alert)).alias("alerts"),
    )
