"""Stored signals corrected for late readings, against the detectors run on all readings; rows made up for the test."""

import datetime as dt
import random
from collections import Counter

from test_crash_cases import T0

from roadsense import schemas
from roadsense.operators.crash import detect_crashes
from roadsense.operators.engine import detect_engine_instability
from roadsense.plans.repair import correct_late_signals
from roadsense.sources import TableStore

DETECTORS = {"CRASH": ("crash_signals", detect_crashes), "ENGINE": ("engine_signals", detect_engine_instability)}


def reading(vehicle, second, delay, speed, load):
    row = dict.fromkeys(schemas.TELEMETRY_FIELDS)
    at = T0 + dt.timedelta(seconds=second)
    row |= {"vehicle_id": vehicle, "event_time": at, "record_time": at + dt.timedelta(seconds=delay), "speed_kmph": speed, "engine_load_pct": load, "dtc_codes": []}
    return tuple(row[field] for field in schemas.TELEMETRY_FIELDS)


def late_by_hand(rows):
    event, record = (schemas.TELEMETRY_FIELDS.index(name) for name in ("event_time", "record_time"))
    seen = {arrived: max((r[event] for r in rows if r[record] < arrived), default=None) for arrived in {r[record] for r in rows}}
    return [seen[r[record]] is not None and r[event] < seen[r[record]] - dt.timedelta(seconds=2) for r in rows]


def counted(df, names):
    rounded = [df[name] if kind not in ("double",) else df[name].cast("decimal(20,6)") for name, kind in df.dtypes if name in names]
    return Counter(map(tuple, df.select(*rounded).collect()))


def store_of(spark, folder, rows):
    store = TableStore(spark, str(folder))
    for name, detect in DETECTORS.values():
        store.append(detect(spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)), name)
    return store


def test_corrected_signals_are_those_of_all_readings(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        reading(vehicle, second, rng.choice([0] * 8 + [4, 45]), rng.choice([20.0, 70.0, 120.0]), rng.choice([30.0, 40.0, 75.0]))
        for vehicle in ("A", "B") for second in range(0, 400) if rng.random() < 0.8
    ]
    rows += rng.sample(rows, 20)
    late = late_by_hand(rows)
    assert 20 < sum(late) < len(rows) / 2
    # A clock far ahead is implausible: it makes no reading late, and raises no signal.
    telemetry = spark.createDataFrame([*rows, reading("C", 10_000, -9_990, 1.0, 1.0)], schemas.TELEMETRY_SCHEMA)
    store = store_of(spark, tmp_path, [r for r, is_late in zip(rows, late, strict=True) if not is_late])
    before = {kind: store.read(name) for kind, (name, _) in DETECTORS.items()}
    changes = correct_late_signals(store, telemetry)
    for kind, (name, detect) in DETECTORS.items():
        expected = detect(spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA))
        assert counted(store.read(name), expected.columns) == counted(expected, expected.columns)
        shown = [c for c in changes.columns if c in expected.columns]
        own = changes.where(changes.kind == kind)
        withdrawn, added = (counted(own.where(own.change == what).select(*shown), shown) for what in ("WITHDRAWN", "ADDED"))
        assert withdrawn and added
        assert counted(before[kind].select(*shown), shown) - withdrawn + added == counted(expected.select(*shown), shown)
        if kind == "CRASH":
            assert not withdrawn & added


def test_nothing_late_changes_nothing(spark, tmp_path):
    rows = [reading("A", second, 0, 100.0 - 50 * (second % 2), 50.0) for second in range(20)]
    store = store_of(spark, tmp_path, rows)
    assert correct_late_signals(store, spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)).count() == 0
    assert store.read("crash_signals").count() == 10 and len(store.versions("crash_signals")) == 1
