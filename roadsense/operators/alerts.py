"""The alert consumer as DataFrame operators: parse, render, trace and check verdicts.

Records of both alert topics carry ``{vehicle_id, signal_time | window_end,
alert_json}`` where ``alert_json`` is the model's raw verdict. Every record is
handled alone (no shuffle), so the same operators serve batch history and a
live stream of both topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.config import CRASH, CRASH_ALERTS_TOPIC, ENGINE
from roadsense.functions import alerts as A
from roadsense.functions import json as J
from roadsense.functions.time import diff_ms, utc_day
from roadsense.operators.ingest import parse_event_time
from roadsense.operators.sequence import time_rank
from roadsense.sources.records import JSON_OPTIONS

SEVERITIES = list(A.SEVERITY_ICONS)
VERDICT_KEYS = ["severity", "explanation", "recommended_action"]


def alert_kind(topic):
    return F.when(topic == CRASH_ALERTS_TOPIC, F.lit(CRASH)).otherwise(F.lit(ENGINE))


def _vehicle_text(v):
    vid = J.member(v, "vehicle_id")
    return (
        F.when(J.is_null_or_absent(vid), F.lit(A.UNKNOWN))
        .when(J.is_string(vid), J.as_string(vid))
        .otherwise(F.to_json(vid))
    )


def record_parts(value: Column) -> Column:
    """struct(rec, a, verdict) of an alert record, from a single parse.

    ``rec`` is the record when it is exactly one JSON object (else null), ``a``
    its ``alert_json`` member, ``verdict`` that member parsed when it is text.
    """

    def from_rec(rec: Column) -> Column:
        def from_member(a: Column) -> Column:
            verdict = F.when(J.is_string(a), J.parse_exact(J.as_string(a))).otherwise(a)
            return F.struct(rec.alias("rec"), a.alias("a"), verdict.alias("verdict"))

        return J.bind(J.member(rec, "alert_json"), from_member)

    return J.bind(J.bind(J.parse_exact(value), lambda p: F.when(J.is_object(p), p)), from_rec)


def parse_alerts(records: DataFrame) -> DataFrame:
    """kind, record_time, parseable, vehicle_id, severity, icon, explanation, recommended_action.

    Keeps ``topic``, ``record_key`` and ``value`` as well for later steps.
    """
    J.keep_last_key(records.sparkSession)
    def fields(parts: Column) -> Column:
        rec = parts["rec"]
        ok = rec.isNotNull()

        def from_verdict(v: Column) -> Column:
            return F.struct(
                ok.alias("parseable"),
                F.when(ok, _vehicle_text(rec)).otherwise(F.lit(A.UNKNOWN)).alias("vehicle_id"),
                F.when(ok, v["severity"]).otherwise(F.lit(A.UNKNOWN)).alias("severity"),
                F.when(ok, v["explanation"]).otherwise(F.lit("")).alias("explanation"),
                F.when(ok, v["recommended_action"]).otherwise(F.lit("")).alias("recommended_action"),
            )

        return J.bind(A.verdict_fields(parts["a"]), from_verdict)

    parsed = J.bind(record_parts(F.col("value")), fields)
    out = records.select(
        "topic", "record_key", "value", alert_kind(F.col("topic")).alias("kind"), "record_time", parsed.alias("_f")
    ).select("topic", "record_key", "value", "kind", "record_time", "_f.*")
    return out.withColumn("icon", A.severity_icon(F.col("severity")))


PARSED_COLUMNS = ["kind", "record_time", "parseable", "vehicle_id", "severity", "icon", "explanation", "recommended_action"]


def render_alerts(parsed: DataFrame) -> DataFrame:
    """Add ``message``: the rendered feed line of each parsed record."""
    message = F.when(
        F.col("parseable"),
        A.render_message(
            F.col("icon"), F.col("kind"), F.col("vehicle_id"), F.col("severity"), F.col("explanation"),
            F.col("recommended_action"),
        ),
    ).otherwise(A.render_unparseable(F.col("kind"), F.col("value")))
    return parsed.withColumn("message", message)


def alert_feed(records: DataFrame) -> DataFrame:
    """kind, record_time, vehicle_id, severity, message: one line per record, duplicates kept."""
    return render_alerts(parse_alerts(records)).select("kind", "record_time", "vehicle_id", "severity", "message")


def parse_failures(records: DataFrame) -> DataFrame:
    """topic, record_time, problem, value for every record the consumer cannot fully use."""
    J.keep_last_key(records.sparkSession)
    def first_problem(parts: Column) -> Column:
        rec, a, verdict = parts["rec"], parts["a"], parts["verdict"]
        sev = J.member(verdict, "severity")
        return (
            F.when(rec.isNull(), F.lit("RECORD_NOT_OBJECT"))
            .when(J.is_null_or_absent(a) | (F.coalesce(J.as_string(a), F.lit("x")) == ""), F.lit("VERDICT_MISSING"))
            .when(J.is_string(a) & verdict.isNull(), F.lit("VERDICT_NOT_JSON"))
            .when(~J.is_object(verdict), F.lit("VERDICT_NOT_OBJECT"))
            .when(~J.is_string(sev) | (F.coalesce(J.as_string(sev), F.lit("")) == ""), F.lit("NO_SEVERITY"))
        )

    problem = J.bind(record_parts(F.col("value")), first_problem)
    return records.select("topic", "record_time", problem.alias("problem"), "value").where(F.col("problem").isNotNull())


def _problems(verdict, not_json):
    keys = J.object_keys(verdict)
    sev = J.member(verdict, "severity")
    checks = F.array_compact(
        F.array(
            F.when(~(J.is_string(sev) & J.as_string(sev).isin(*SEVERITIES)), F.lit("BAD_SEVERITY")),
            F.when(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in VERDICT_KEYS]))) > 0, F.lit("EXTRA_KEYS")),
            F.when(~J.is_string(J.member(verdict, "recommended_action")), F.lit("NO_ACTION")),
            F.when(~J.is_string(J.member(verdict, "explanation")), F.lit("NO_EXPLANATION")),
        )
    )
    return (
        F.when(not_json, F.array(F.lit("NOT_JSON")))
        .when(~J.is_object(verdict), F.array(F.lit("NOT_OBJECT")))
        .otherwise(F.array_sort(checks))
    )


def verdict_conformance(records: DataFrame) -> DataFrame:
    """topic, record_time, vehicle_id, conforms, problems for records that are JSON objects.

    Problems: NOT_JSON (absent, null, or text that does not parse), NOT_OBJECT,
    BAD_SEVERITY (not exactly LOW, MEDIUM, HIGH or CRITICAL), NO_EXPLANATION,
    NO_ACTION, EXTRA_KEYS.
    """
    J.keep_last_key(records.sparkSession)
    def check(parts: Column) -> Column:
        rec, a, verdict = parts["rec"], parts["a"], parts["verdict"]
        not_json = J.is_null_or_absent(a) | (J.is_string(a) & verdict.isNull())
        return F.struct(
            rec.isNotNull().alias("is_record"), _vehicle_text(rec).alias("vehicle_id"), _problems(verdict, not_json).alias("problems")
        )

    staged = records.select("topic", "record_time", J.bind(record_parts(F.col("value")), check).alias("_c"))
    return staged.where(F.col("_c.is_record")).select(
        "topic", "record_time", F.col("_c.vehicle_id").alias("vehicle_id"),
        (F.size("_c.problems") == 0).alias("conforms"), F.col("_c.problems").alias("problems"),
    )


def reply_problems(reply):
    """Conformance problems of a raw model reply (text), as for a stored ``alert_json`` string."""
    verdict = J.parse_exact(reply)
    return _problems(verdict, reply.isNull() | verdict.isNull())


def severity_counts(records: DataFrame) -> DataFrame:
    """day, kind, severity, alerts, vehicles (distinct known vehicle ids)."""
    parsed = parse_alerts(records)
    return parsed.groupBy(utc_day("record_time").alias("day"), "kind", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct(F.when(F.col("vehicle_id") != A.UNKNOWN, F.col("vehicle_id"))).alias("vehicles"),
    )


def known_vehicle_alerts(records: DataFrame) -> DataFrame:
    return render_alerts(parse_alerts(records)).where(F.col("parseable") & (F.col("vehicle_id") != A.UNKNOWN))


def latest_alert_per_vehicle(records: DataFrame) -> DataFrame:
    """The newest alert of every vehicle (ties to the greatest message) and its alert count."""
    alerts = known_vehicle_alerts(records)
    latest = F.max_by(
        F.struct("record_time", "kind", "severity", "message"), F.struct("record_time", "message")
    )
    return alerts.groupBy("vehicle_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("alerts")).select(
        "vehicle_id", "l.record_time", "l.kind", "l.severity", "l.message", "alerts"
    )


def vehicle_alert_history(records: DataFrame) -> DataFrame:
    """Each vehicle's alerts with seq (ties share) and the gap to the latest strictly earlier alert."""
    alerts = known_vehicle_alerts(records).select("vehicle_id", "record_time", "kind", "severity")
    ranked = time_rank(alerts, "vehicle_id", "record_time", bucket="1 day")
    return ranked.select("vehicle_id", "record_time", "kind", "severity", "seq", diff_ms("record_time", "prev_time").alias("gap_ms"))


def redeliveries(records: DataFrame) -> DataFrame:
    """Groups of identical records (null equal to null) delivered more than once."""
    return (
        records.groupBy("topic", "record_key", "record_time", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def alert_records(alerts: DataFrame, topic: str, time_col: str) -> DataFrame:
    """topic, record_key and value of stored alerts as the alert topics hold them; the reply stays text whatever it holds."""
    key = F.when(F.col("vehicle_id") != "", F.col("vehicle_id"))
    value = F.to_json(F.struct("vehicle_id", time_col, "alert_json"), JSON_OPTIONS)
    return alerts.select(F.lit(topic).alias("topic"), key.alias("record_key"), value.alias("value"))


def alert_signal_keys(records: DataFrame) -> DataFrame:
    """kind, vehicle_id, signal_time of every alert record that names its signal.

    The time is ``signal_time`` for crash alerts and ``window_end`` for engine
    alerts, read as ISO-8601 text.
    """
    J.keep_last_key(records.sparkSession)
    def keys(parts: Column) -> Column:
        rec = parts["rec"]
        t = F.coalesce(J.as_string(J.member(rec, "signal_time")), J.as_string(J.member(rec, "window_end")))
        return F.struct(J.as_string(J.member(rec, "vehicle_id")).alias("vehicle_id"), parse_event_time(t).alias("signal_time"))

    staged = records.select(alert_kind(F.col("topic")).alias("kind"), J.bind(record_parts(F.col("value")), keys).alias("_k"))
    return staged.select("kind", "_k.vehicle_id", "_k.signal_time").where(
        F.col("vehicle_id").isNotNull() & F.col("signal_time").isNotNull()
    )


def reconcile(signals: DataFrame, alert_keys: DataFrame) -> DataFrame:
    """Per UTC day and kind: signals, signals with an alert, signals without one, and alerts without a signal.

    Signals and alerts are matched on kind, vehicle id and time (the crash
    signal time, the engine window end). Both sides are first counted per key,
    so repeated signals or redelivered alerts never fan out in the join.
    """
    keys = ["kind", "vehicle_id", "signal_time"]
    s = signals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_signals"))
    a = alert_keys.groupBy(*keys).agg(F.count(F.lit(1)).alias("_alerts"))
    both = s.join(a, keys, "full_outer")
    return both.groupBy(utc_day("signal_time").alias("day"), "kind").agg(
        F.sum(F.coalesce("_signals", F.lit(0))).cast("bigint").alias("signals"),
        F.sum(F.when(F.col("_alerts").isNotNull(), F.coalesce("_signals", F.lit(0))).otherwise(F.lit(0))).cast("bigint").alias("alerted_signals"),
        F.sum(F.when(F.col("_alerts").isNull(), F.col("_signals")).otherwise(F.lit(0))).cast("bigint").alias("unalerted_signals"),
        F.sum(F.when(F.col("_signals").isNull(), F.col("_alerts")).otherwise(F.lit(0))).cast("bigint").alias("orphan_alerts"),
    )
