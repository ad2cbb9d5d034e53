"""Golden cases for the crash and engine rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Row

from roadsense import schemas
from roadsense.operators.crash import detect_crashes, motion_features
from roadsense.operators.engine import detect_engine_instability, engine_load_stats

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def telemetry(spark, events, vehicle="VEH-1"):
    rows = []
    for i, ev in enumerate(events):
        ms, speed = ev[0], ev[1]
        accel = ev[2] if len(ev) > 2 else [0, 0, 1]
        rows.append(
            dict(
                vehicle_id=vehicle,
                event_id=f"e{i:03d}",
                event_time=T0 + dt.timedelta(milliseconds=ms),
                record_time=T0 + dt.timedelta(milliseconds=ms + 5),
                speed_kmph=float(speed),
                engine_load_pct=50.0,
                dtc_codes=[],
                accel=None if accel is None else Row(x=float(accel[0]), y=float(accel[1]), z=float(accel[2])),
            )
        )
    full = [{f: r.get(f) for f in schemas.TELEMETRY_FIELDS} for r in rows]
    return spark.createDataFrame(full, schemas.TELEMETRY_SCHEMA)


CRASH_CASES = {
    "both rules": ([[0, 80], [1000, 25, [20, 10, 30]]], [[1000, "HARD_DECEL"]]),
    "normal cruise": ([[0, 80], [1000, 83], [2000, 80]], []),
    "exactly -40": ([[0, 80], [1000, 40]], [[1000, "HARD_DECEL"]]),
    "just short": ([[0, 80], [1000, 40.5]], []),
    "magnitude exactly 25": ([[0, 80], [1000, 80, [15, 0, 20]]], [[1000, "IMPACT_SPIKE"]]),
    "impact on first event": ([[0, 80, [30, 0, 30]]], []),
    "gap exactly 2 s": ([[0, 80], [2000, 25]], [[2000, "HARD_DECEL"]]),
    "gap of 2.001 s": ([[0, 80], [2001, 25, [30, 0, 30]]], []),
    "no accelerometer": ([[0, 80], [1000, 25, None]], [[1000, "HARD_DECEL"]]),
    "floating-point edge": ([[0, 64.1], [1000, 24.1]], []),
    "two smaller drops": ([[0, 80], [1000, 55], [2000, 30]], []),
    "arrives out of order": ([[1000, 25], [0, 80]], [[1000, "HARD_DECEL"]]),
}


@pytest.mark.parametrize("case", sorted(CRASH_CASES))
def test_crash_case(spark, case):
    events, expected = CRASH_CASES[case]
    got = detect_crashes(telemetry(spark, events)).collect()
    assert sorted([int((r.signal_time - T0.replace(tzinfo=None)).total_seconds() * 1000), r.reason] for r in got) == sorted(expected)


def test_repeated_impact_row_fires_twice(spark):
    # Two identical rows: the copy pairs with the first, so both the drop and the impact fire.
    df = telemetry(spark, [[0, 80], [1000, 25, [30, 0, 30]]])
    df = df.union(df.where("speed_kmph = 25"))
    got = sorted(r.reason for r in detect_crashes(df).collect())
    assert got == ["HARD_DECEL", "IMPACT_SPIKE"]


def test_null_event_time_is_skipped_and_first_row_has_no_predecessor(spark):
    df = telemetry(spark, [[0, 80], [1000, 30]])
    df = df.union(df.limit(1).selectExpr(*[f"CAST(NULL AS TIMESTAMP) AS event_time" if c == "event_time" else c for c in df.columns]))
    feats = motion_features(df).orderBy("event_time").collect()
    assert len(feats) == 2
    assert feats[0].prev_speed is None and feats[0].gap_ms is None
    assert feats[1].gap_ms == 1000 and feats[1].speed_delta == -50.0


def test_predecessor_across_time_buckets(spark):
    # Readings 40 minutes apart fall in different buckets; the pairing must still be exact.
    df = telemetry(spark, [[0, 80], [2_400_000, 70], [2_401_000, 20]])
    feats = motion_features(df, bucket="1 minute").orderBy("event_time").collect()
    assert [f.prev_speed for f in feats] == [None, 80.0, 70.0]
    assert [f.gap_ms for f in feats] == [None, 2_400_000, 1000]


def loads(spark, start_ms, values):
    rows = []
    for i, v in enumerate(values):
        rows.append(
            {
                **{f: None for f in schemas.TELEMETRY_FIELDS},
                "vehicle_id": "VEH-1",
                "event_time": T0 + dt.timedelta(milliseconds=start_ms + 1000 * i),
                "record_time": T0 + dt.timedelta(milliseconds=start_ms + 1000 * i),
                "speed_kmph": 50.0,
                "engine_load_pct": None if v is None else float(v),
                "dtc_codes": [],
            }
        )
    return spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)


ENGINE_CASES = {
    "oscillation": (0, [10, 100, 10, 100, 10, 100, 10, 100, 55, 55], [[55, 42.426407, 90]]),
    "deviation exactly 15": (0, [40, 55, 70], []),
    "deviation only": (0, [40, 70], [[55, 21.213203, 30]]),
    "range exactly 40": (0, [50] * 9 + [90], []),
    "range only": (0, [50] * 9 + [90.5], [[54.05, 12.807225, 40.5]]),
    "one reading": (0, [100], []),
    "straddles a boundary": (9000, [10, 100], []),
    "null reading": (0, [20, None, 80], [[50, 42.426407, 60]]),
}


@pytest.mark.parametrize("case", sorted(ENGINE_CASES))
def test_engine_case(spark, case):
    start, values, expected = ENGINE_CASES[case]
    got = detect_engine_instability(loads(spark, start, values)).collect()
    assert [[round(r.avg_load, 6), round(r.stddev_load, 6), round(r.load_range, 6)] for r in got] == [
        [round(float(a), 6) for a in e] for e in expected
    ]


def test_one_reading_has_null_deviation(spark):
    stats = engine_load_stats(loads(spark, 0, [100])).collect()
    assert len(stats) == 1 and stats[0].stddev_load is None and stats[0].readings == 1
