"""Stored signals against stored alerts: which signals were alerted, failed, or never reached an agent.

Signals and alerts are matched on kind, vehicle id and time (the crash signal's time, the engine
window's end). Alerts are summed up per key first, so repeated alerts never multiply signals, and a
vehicle id that many devices share is spread over its times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.config import CRASH, ENGINE
from roadsense.functions.time import utc_day
from roadsense.operators.enrich import crash_requests, engine_requests

ALERTED = "ALERTED"
FAILED = "FAILED"
MISSING = "MISSING"
SIGNAL_KEYS = ["kind", "vehicle_id", "signal_time"]


def stored_signals(crash_signals: DataFrame, engine_signals: DataFrame) -> DataFrame:
    """kind, vehicle_id, signal_time, day and prompt of the rows of both signal tables."""
    crash = crash_signals.withColumn("day", utc_day("signal_time"))
    engine = engine_signals.withColumn("day", utc_day("window_start"))
    cols = [*SIGNAL_KEYS, "day", "prompt"]
    return crash_requests(crash, ("day",)).select(*cols).unionByName(engine_requests(engine, ("day",)).select(*cols))


def stored_alerts(crash_alerts: DataFrame, engine_alerts: DataFrame) -> DataFrame:
    """kind, vehicle_id, signal_time and alert_json of the rows of both alert tables."""
    return crash_alerts.select(F.lit(CRASH).alias("kind"), "vehicle_id", "signal_time", "alert_json").unionByName(
        engine_alerts.select(F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_end").alias("signal_time"), "alert_json")
    )


def with_alert_status(signals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``status`` to every signal: ALERTED if any of its alerts holds a reply, FAILED if none does, MISSING without alerts."""
    answered = alerts.groupBy(*SIGNAL_KEYS).agg(F.max(F.col("alert_json").isNotNull()).alias("_answered"))
    status = F.when(F.col("_answered"), ALERTED).when(F.col("_answered").isNotNull(), FAILED).otherwise(MISSING)
    return signals.join(answered, SIGNAL_KEYS, "left").withColumn("status", status).drop("_answered")


def alert_coverage(signals: DataFrame, alerts: DataFrame) -> DataFrame:
    """day, kind, signals, alerted, failed and missing: how far the agents have followed the signals of each day."""
    counts = [F.count_if(F.col("status") == status).alias(status.lower()) for status in (ALERTED, FAILED, MISSING)]
    return with_alert_status(signals, alerts).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("signals"), *counts)


def signal_changes(stored: DataFrame, found: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per kind, vehicle and time: signals stored so far and found anew, copies counted, what changed, and whether an alert answers them.

    The three inputs are counted together, so each is shuffled once, as counts.
    """
    counted = [
        rows.select(*SIGNAL_KEYS, *(F.lit(int(own is rows)).cast("bigint").alias(name) for name, own in (("stored", stored), ("found", found))), answered.alias("alerted"))
        for rows, answered in ((stored, F.lit(False)), (found, F.lit(False)), (alerts, F.col("alert_json").isNotNull()))
    ]
    change = F.when(F.col("stored") == 0, "ADDED").when(F.col("found") == 0, "REMOVED").otherwise("KEPT")
    sums = [F.sum("stored").alias("stored"), F.sum("found").alias("found"), F.max("alerted").alias("alerted")]
    seen = counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy(*SIGNAL_KEYS).agg(*sums)
    return seen.where("stored + found > 0").select(*SIGNAL_KEYS, "stored", "found", change.alias("change"), "alerted")
