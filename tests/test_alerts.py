"""Alert consumer jobs against a plain-Python statement of the rules."""

import datetime as dt
import json

import pytest
from alerts_bruteforce import conformance, failure

from roadsense.operators import alerts
from roadsense.sources import read_alert_records

T = dt.datetime(2026, 6, 1, 12, 0, 0)
GOOD = {"severity": "HIGH", "explanation": "e", "recommended_action": "a"}

# Records made up for the test: each verdict shape the model or topic may produce.
ODD_VALUES = [
    json.dumps({"vehicle_id": "V1", "alert_json": json.dumps(GOOD)}),
    json.dumps({"vehicle_id": "V1", "alert_json": GOOD}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":"high"}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":"urgent"}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":""}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":null}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":3}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": " padded high " }),
    json.dumps({"vehicle_id": "V1", "alert_json": 'Sure! {"severity":"LOW"}'}),
    json.dumps({"vehicle_id": "V1", "alert_json": '{"severity":"LOW"} thanks'}),
    json.dumps({"vehicle_id": "V1", "alert_json": "```json\n{}\n```"}),
    json.dumps({"vehicle_id": "V1", "alert_json": "[1,2]"}),
    json.dumps({"vehicle_id": "V1", "alert_json": "42"}),
    json.dumps({"vehicle_id": "V1", "alert_json": 42}),
    json.dumps({"vehicle_id": "V1", "alert_json": ""}),
    json.dumps({"vehicle_id": "V1", "alert_json": None}),
    json.dumps({"vehicle_id": "V1"}),
    json.dumps({"alert_json": json.dumps(GOOD)}),
    json.dumps({"vehicle_id": None, "alert_json": json.dumps({**GOOD, "extra": 1})}),
    json.dumps({"vehicle_id": "V2", "alert_json": json.dumps({"severity": " low ", "explanation": "überall 日本"})}),
    json.dumps([1, 2]),
    "not json at all",
    "",
]


# What the feed shows for each of them: vehicle, severity, explanation and action; None: not readable.
SHOWN = [
    ("V1", "HIGH", "e", "a"),
    ("V1", "HIGH", "e", "a"),
    ("V1", "HIGH", "", ""),
    ("V1", "URGENT", "", ""),
    *[("V1", "?", "", "")] * 3,
    ("V1", "?", " padded high ", ""),
    ("V1", "?", 'Sure! {"severity":"LOW"}', ""),
    ("V1", "?", '{"severity":"LOW"} thanks', ""),
    ("V1", "?", "```json\n{}\n```", ""),
    *[("V1", "?", "", "")] * 6,
    ("?", "HIGH", "e", "a"),
    ("?", "HIGH", "e", "a"),
    ("V2", " LOW ", "überall 日本", ""),
    None,
    None,
    None,
]
MESSAGES = {
    1: "🟠 [CRASH] V1  severity=HIGH\n    why:    e\n    action: a",
    2: "🟠 [ENGINE] V1  severity=HIGH",
    3: "⚪ [CRASH] V1  severity=URGENT",
    7: "⚪ [CRASH] V1  severity=?\n    why:    " + " padded high ",
    21: "[CRASH] (unparseable) not json at all",
}


@pytest.fixture(scope="module")
def odd_records(spark):
    rows = [("crash_alerts" if i % 2 else "engine_alerts", None, T + dt.timedelta(seconds=i), v) for i, v in enumerate(ODD_VALUES)]
    return spark.createDataFrame(rows, "topic string, record_key string, record_time timestamp, value string")


def check_all(records):
    rows = records.collect()
    feed = alerts.render_alerts(alerts.parse_alerts(records)).collect()
    assert len(feed) == len(rows)
    fails = {(r.record_time, r.value): r.problem for r in alerts.parse_failures(records).collect()}
    for r in rows:
        assert fails.get((r.record_time, r.value)) == failure(r.value), r.value
    conf = {(r.record_time, r.topic): list(r.problems) for r in alerts.verdict_conformance(records).collect()}
    for r in rows:
        assert conf.get((r.record_time, r.topic)) == conformance(r.value), r.value


def test_odd_records(odd_records):
    check_all(odd_records)


def test_feed_of_odd_records(odd_records):
    feed = alerts.render_alerts(alerts.parse_alerts(odd_records)).orderBy("record_time").collect()
    for i, (row, shown) in enumerate(zip(feed, SHOWN, strict=True)):
        assert row.kind == ("CRASH" if i % 2 else "ENGINE")
        assert row.parseable == (shown is not None), ODD_VALUES[i]
        assert (row.vehicle_id, row.severity, row.explanation, row.recommended_action) == (shown or ("?", "?", "", "")), ODD_VALUES[i]
        assert MESSAGES.get(i, row.message) == row.message


def test_stored_records(spark, data_root):
    check_all(read_alert_records(spark, f"{data_root}/sf0.1"))


def test_odd_folder_records(spark, data_root):
    check_all(read_alert_records(spark, f"{data_root}/odd"))


def test_alert_history_equals_plain_window(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    for folder in ("sf0.1", "odd"):
        records = read_alert_records(spark, f"{data_root}/{folder}")
        got = alerts.vehicle_alert_history(records)
        a = alerts.known_vehicle_alerts(records).withColumn("_us", F.unix_micros("record_time"))
        w = Window.partitionBy("vehicle_id").orderBy("_us")
        earlier = F.max("_us").over(w.rangeBetween(Window.unboundedPreceding, -1))
        want = a.select(
            "vehicle_id", "record_time", "kind", "severity", F.rank().over(w).cast("bigint").alias("seq"),
            F.floor((F.col("_us") - earlier) / 1000).cast("bigint").alias("gap_ms"),
        )
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reconciliation_matches_alerts_to_signals(spark, sf001):
    from pyspark.sql import functions as F

    from roadsense.operators.crash import detect_crashes
    from roadsense.sources import read_telemetry

    signals = detect_crashes(read_telemetry(spark, sf001))
    # Alert records made up for the test: one per signal, plus one for a signal that never happened.
    made = signals.select(
        F.lit("crash_alerts").alias("topic"), F.col("vehicle_id").alias("record_key"), F.col("signal_time").alias("record_time"),
        F.to_json(F.struct("vehicle_id", "signal_time", F.lit('{"severity":"LOW"}').alias("alert_json")),
                  {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}).alias("value"),
    )
    extra = spark.createDataFrame(
        [("crash_alerts", "X", None, '{"vehicle_id": "X", "signal_time": "2026-06-03T00:00:00.000Z", "alert_json": "{}"}')],
        "topic string, record_key string, record_time timestamp, value string",
    )
    out = alerts.reconcile(
        signals.select(F.lit("CRASH").alias("kind"), "vehicle_id", "signal_time"),
        alerts.alert_signal_keys(made.unionByName(extra)),
    ).collect()
    total = signals.count()
    assert sum(r.signals for r in out) == total == sum(r.alerted_signals for r in out)
    assert sum(r.unalerted_signals for r in out) == 0 and sum(r.orphan_alerts for r in out) == 1
