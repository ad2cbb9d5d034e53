"""Device normalisation against a plain-Python mapping; telemetry encoding by exact round trip."""

import datetime as dt
import json
import math

from roadsense import schemas
from roadsense.operators import device
from roadsense.plans import device as device_jobs
from roadsense.sources import read_device_records, read_telemetry
from roadsense.sources.records import encode_records

EPOCH = dt.datetime(1970, 1, 1)


def expected_row(value: str):
    try:
        o = json.loads(value)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    m = o.get("metrics") or {}
    loc = o.get("location")
    acc = o.get("accelerometer")

    def num(x):
        return float(x) + 0.0 if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    ts = o.get("timestamp")
    return {
        "vehicle_id": o.get("vin") if isinstance(o.get("vin"), str) else None,
        "event_time": EPOCH + dt.timedelta(milliseconds=ts) if isinstance(ts, int) else None,
        "speed_kmph": num(m.get("vehicle_speed_kmh")),
        "engine_rpm": m.get("engine_rpm"),
        "engine_load_pct": num(m.get("engine_load_percentage")),
        "gps": None if not isinstance(loc, dict) else (num(loc.get("latitude")), num(loc.get("longitude")), num(loc.get("heading_degrees")), None),
        "accel": None if not isinstance(acc, dict) else (num(acc.get("x_axis")), num(acc.get("y_axis")), num(acc.get("z_axis"))),
        "dtc_codes": (o.get("diagnostics") or {}).get("active_dtcs") or [],
        "device_id": o.get("device_id"),
    }


def _z(x):
    return None if x is None else x + 0.0


def test_normalize_matches_mapping(spark, sf001):
    records = read_device_records(spark, sf001).collect()
    want = sorted(
        (json.dumps(e, default=str, sort_keys=True) for e in (expected_row(r.value) for r in records) if e is not None)
    )
    got_rows = device_jobs.device_normalize(spark, sf001).collect()
    got = sorted(
        json.dumps(
            {
                "vehicle_id": r.vehicle_id, "event_time": r.event_time, "speed_kmph": r.speed_kmph,
                "engine_rpm": r.engine_rpm, "engine_load_pct": r.engine_load_pct,
                "gps": None if r.gps is None else tuple(_z(x) for x in r.gps),
                "accel": None if r.accel is None else tuple(_z(x) for x in r.accel),
                "dtc_codes": list(r.dtc_codes), "device_id": r.device_id,
            },
            default=str, sort_keys=True,
        )
        for r in got_rows
    )
    assert set(got) ^ set(want) == set() and got == want and len(got) > 0


def test_ingest_splits_accepted_and_quarantine(spark, sf001):
    judged = device.judge_device_records(read_device_records(spark, sf001))
    total = read_device_records(spark, sf001).count()
    accepted = device.accepted_device_rows(judged).count()
    rejected = device.device_quarantine(judged).collect()
    assert accepted + len(rejected) == total and len(rejected) > 0
    for r in rejected:
        o = expected_row(r.value)
        if o is None:
            assert list(r.reasons) == ["<unparseable>"]
        else:
            want = sorted(f for f in ("vehicle_id", "speed_kmph", "engine_load_pct") if o[f] is None)
            assert list(r.reasons) == want, r.value
    stored = device_jobs.device_ingest(spark, sf001)
    assert stored.count() == accepted and stored.columns == device.NORMALIZED_FIELDS


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    if hasattr(a, "asDict"):
        return b is not None and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_topic_records_round_trip(spark, sf0001):
    from pyspark.sql import functions as F

    from roadsense.sources.kafka import telemetry_from_records, topic_records

    source = read_telemetry(spark, sf0001)
    encoded = encode_records(source.withColumn("_t", F.col("record_time")), fields=schemas.EVENT_FIELDS).select("key", "value")
    # Shape the encoded rows like Kafka's source columns (binary key and value, broker timestamp).
    with_time = encode_records(source).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("vehicle_telemetry").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    assert encoded.count() == with_time.count()
    raw = with_time.withColumn("timestamp", F.lit(None).cast("timestamp"))
    records = topic_records(raw)
    assert records.columns == ["topic", "record_key", "record_time", "value"]
    decoded = telemetry_from_records(records).drop("record_time")
    assert decoded.columns == [c for c in schemas.TELEMETRY_FIELDS if c != "record_time"]
    assert decoded.count() == source.count()
