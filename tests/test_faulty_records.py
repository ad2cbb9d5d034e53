"""Single odd records, limits and ranges leave all other rows as they are."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadsense import schemas
from roadsense.config import CRASH, ENGINE
from roadsense.operators import device
from roadsense.operators.enrich import Agent
from roadsense.plans import detection, enrich
from roadsense.sources import TableStore, kafka, read_telemetry


def test_huge_device_time_spares_other_records(spark):
    # Device payloads made up for the test.
    values = [json.dumps({"vin": vin, "timestamp": at}) for vin, at in (("A", 9_000_000_000_000_000_000), ("B", 1_780_000_000_000))]
    records = spark.createDataFrame([(None, dt.datetime(2026, 6, 1), v) for v in values], "record_key string, record_time timestamp, value string")
    times = {r.vehicle_id: r.event_time for r in device.normalize_device_records(records).collect()}
    assert times["A"] is None and times["B"] is not None


def test_topic_times_in_any_iso_form(spark):
    texts = ["2026-06-25T13:45:02Z", "2026-06-25T15:45:02+02:00", "2026-06-25T13:45:02.000Z"]
    values = [(dt.datetime(2026, 6, 26), json.dumps({"vehicle_id": "T", "event_time": t})) for t in texts]
    decoded = kafka.telemetry_from_records(spark.createDataFrame(values, "record_time timestamp, value string"))
    assert decoded.columns == schemas.TELEMETRY_FIELDS
    assert decoded.where("event_time is not null").select("event_time").distinct().count() == 1
    assert decoded.where("event_time is null").count() == 0


def test_each_agent_has_its_own_attempt_limit(spark, tmp_path):
    class Prose:
        def generate(self, system_prompt, prompt, key):
            return "no verdict"

    agents = {kind: Agent(kind, kind, "m", "p", n, ["severity"]) for kind, n in ((CRASH, 3), (ENGINE, 2))}
    requests = spark.createDataFrame([(kind, "V", None, "x") for kind in agents], "kind string, vehicle_id string, signal_time timestamp, prompt string")
    rows = enrich.attempt_verdicts(TableStore(spark, str(tmp_path)), requests, agents, Prose).collect()
    assert {r.kind: (r.attempts, r.valid) for r in rows} == {CRASH: (3, False), ENGINE: (2, False)}


def test_backfill_keeps_the_other_rows_of_a_detected_table(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    telemetry = read_telemetry(spark, sf001)
    before = detection.store_crash_signals(store, detection.detect_crashes(telemetry))
    count = before.count()
    start, end = detection.history_span(spark, sf001)
    rows = detection.backfill_crash_signals(telemetry, start, end)
    detection.replace_range(store, "crash_signals", rows, "signal_time", start, end)
    assert store.read("crash_signals", schemas.CRASH_SIGNAL_SCHEMA).count() == count > rows.count()


def test_flow_resumes_after_one_stored_detector(spark, sf001, tmp_path):
    flow = enrich.AlertFlow(spark, str(tmp_path))
    telemetry = read_telemetry(spark, sf001)
    crash = detection.detect_crashes(telemetry).select(*schemas.CRASH_SIGNAL_FIELDS).withColumn("signal_id", F.expr("uuid()"))
    flow.store.append(crash, "crash_signals")
    (tmp_path / "alerts" / "_temporary").mkdir(parents=True)
    feed = flow.run(telemetry, enrich.enrich.load_agents(enrich.read_agent_configs(spark, sf001)))
    assert feed.where("kind = 'CRASH'").count() == crash.count()
