"""Values of the alert and ingest reports on a few made-up records and request bodies."""

import datetime as dt
import json

import pytest

from roadsense import schemas
from roadsense.operators import alerts
from roadsense.plans import fleet

T0 = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 6, 1)


def alert(second, vehicle, severity, topic="crash_alerts"):
    value = json.dumps({"vehicle_id": vehicle, "alert_json": {"severity": severity, "explanation": "e", "recommended_action": "a"}})
    return topic, vehicle, T0 + dt.timedelta(seconds=second), value


@pytest.fixture(scope="module")
def records(spark):
    rows = [alert(0, "V1", "HIGH"), alert(0, "V1", "HIGH"), alert(5, "V1", "LOW"), alert(3, "V2", "HIGH"), alert(4, "V2", "LOW", "engine_alerts")]
    return spark.createDataFrame(rows, schemas.ALERT_RECORD_SCHEMA)


def test_alert_reports(records):
    counts = {(r.day, r.kind, r.severity): (r.alerts, r.vehicles) for r in alerts.severity_counts(records).collect()}
    assert counts == {(DAY, "CRASH", "HIGH"): (3, 2), (DAY, "CRASH", "LOW"): (1, 1), (DAY, "ENGINE", "LOW"): (1, 1)}
    latest = sorted((r.vehicle_id, r.kind, r.severity, r.alerts) for r in alerts.latest_alert_per_vehicle(records).collect())
    assert latest == [("V1", "CRASH", "LOW", 3), ("V2", "ENGINE", "LOW", 2)]
    assert [(r.record_key, r.copies) for r in alerts.redeliveries(records).collect()] == [("V1", 2)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    event = {"vehicle_id": "V1", "event_time": "2026-06-01T12:00:00+02:00", "speed_kmph": "7.5", "engine_load_pct": 5, "colour": "red"}
    bodies = [json.dumps(event), json.dumps([event, {**event, "speed_kmph": "fast"}, {"speed_kmph": None}]), "{"]
    rows = [(n, T0 + dt.timedelta(seconds=n), None, body) for n, body in enumerate(bodies)]
    folder = str(tmp_path_factory.mktemp("payloads"))
    spark.createDataFrame(rows, schemas.INGEST_PAYLOAD_SCHEMA).write.parquet(f"{folder}/ingest_payloads.parquet")
    return folder


def test_clean_telemetry_accounts_for_every_row(spark, sf001, tmp_path):
    from roadsense.operators import quality
    from roadsense.sources import TableStore, read_telemetry

    telemetry = read_telemetry(spark, sf001)
    store = TableStore(spark, str(tmp_path))
    clean = fleet.clean_telemetry(telemetry, store)
    assert clean.columns == telemetry.columns
    quarantine = store.read("quarantine")
    faults = {f for r in quarantine.select("faults").distinct().collect() for f in r.faults}
    assert faults == {"ID", "SPEED", "TIME"}
    assert quarantine.where("array_contains(faults, 'TIME')").count() == quality.implausible_times(telemetry).count()
    sound = quality.with_faults(telemetry).where("size(faults) = 0").drop("faults")
    removed = quality.duplicates(sound).selectExpr("sum(copies - 1)").first()[0]
    assert telemetry.count() == clean.count() + quarantine.count() + removed and removed > 0
    again = fleet.clean_telemetry(clean, TableStore(spark, str(tmp_path / "again")))
    assert again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0
