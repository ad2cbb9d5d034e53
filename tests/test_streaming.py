"""Continuous jobs on small hand-built micro-batches: watermark, late rows, replay and restart."""

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_crash_cases import CRASH_CASES, T0

from roadsense import schemas
from roadsense.config import FlowSettings, StreamSettings
from roadsense.operators.crash import detect_crashes
from roadsense.sources.store import complete_parts, write_part
from roadsense.streaming import jobs

FAR = 10**12  # a reading far in the future (ms), for a vehicle of its own, closes every window


def row(ms, speed=50.0, load=50.0, accel=(0, 0, 1), vehicle="VEH-1", n=0):
    from pyspark.sql import Row

    r = {f: None for f in schemas.TELEMETRY_FIELDS}
    r.update(
        vehicle_id=vehicle, event_id=f"e{ms}-{n}", event_time=T0 + dt.timedelta(milliseconds=ms),
        record_time=T0 + dt.timedelta(milliseconds=ms), speed_kmph=float(speed), engine_load_pct=float(load),
        dtc_codes=[], accel=None if accel is None else Row(x=float(accel[0]), y=float(accel[1]), z=float(accel[2])),
    )
    return r


def sentinel():
    return row(FAR, vehicle="~end~")


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")


def source(spark, folder):
    return spark.readStream.schema(schemas.TELEMETRY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/*.parquet")


def run_stats(spark, batches):
    root = tempfile.mkdtemp(prefix="stream-")
    write_batches(spark, f"{root}/src", batches)
    q = jobs.start_engine_stats(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    out = spark.read.schema("vehicle_id string, window_start timestamp, readings bigint").parquet(f"{root}/out")
    rows = sorted((r.window_start, r.readings) for r in out.where("vehicle_id = 'VEH-1'").collect())
    telemetry = spark.createDataFrame([r for batch in batches for r in batch], schemas.TELEMETRY_SCHEMA)
    late = jobs.count_late_rows(telemetry, out, q, f"{root}/late")
    # Another run finds no new data and reports the same number.
    q = jobs.start_engine_stats(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    assert jobs.count_late_rows(telemetry, out, q, f"{root}/late") == late
    return [n for _, n in rows], late


def test_late_row_dropped(spark):
    batches = [[row(1000)], [row(13000)], [row(14000)], [row(15000), row(5000), row(10500)], [sentinel()]]
    counts, dropped = run_stats(spark, batches)
    assert counts == [1, 4] and dropped == 1


def test_every_late_row_is_counted_over_more_batches_than_spark_reports(spark):
    # Three late readings of one window, then more batches than the progress reports that Spark keeps.
    late = [row(1000, n=1), row(2000, n=2), row(3000, n=3)]
    batches = [[row(13000)], [row(14000)], late] + [[row(15000 + 10 * i)] for i in range(101)] + [[sentinel()]]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        counts, dropped = run_stats(spark, batches)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert counts == [103] and dropped == 3


def test_open_window_waits_for_the_watermark(spark):
    batches = [[row(1000)], [row(13000)], [row(14000)], [row(15000), row(5000), row(10500)]]
    counts, _ = run_stats(spark, batches)
    assert counts == [1]


def test_one_batch_of_grace(spark):
    counts, dropped = run_stats(spark, [[row(1000)], [row(13000)], [row(5000)], [sentinel()]])
    assert counts == [2, 1] and dropped == 0


def events(case):
    out = []
    for n, ev in enumerate(CRASH_CASES[case][0]):
        accel = ev[2] if len(ev) > 2 else (0, 0, 1)
        out.append(row(ev[0], speed=ev[1], accel=accel, n=n))
    return out


@pytest.mark.parametrize("case", sorted(CRASH_CASES))
def test_crash_case_replayed_one_event_per_batch(spark, case):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = events(case)
    write_batches(spark, f"{root}/src", [[r] for r in rows] + [[sentinel()]])
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck").awaitTermination()
    got = spark.read.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(f"{root}/out") if os.path.exists(f"{root}/out") else None
    got_rows = [] if got is None else got.collect()
    batch = detect_crashes(spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)).collect()
    assert sorted(map(tuple, got_rows)) == sorted(map(tuple, batch))


def test_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # A made-up drive: steady cruise with three hard stops, delivered in two stretches.
    rows = [row(i * 1000, speed=(20 if i % 7 == 6 else 80), n=i) for i in range(60)]
    write_batches(spark, f"{root}/src", [rows[i : i + 10] for i in range(0, 30, 10)])
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck").awaitTermination()
    more = [rows[i : i + 10] for i in range(30, 60, 10)] + [[sentinel()]]
    for j, rs in enumerate(more):
        spark.createDataFrame(rs, schemas.TELEMETRY_SCHEMA).coalesce(1).write.parquet(f"{root}/src/part-{10 + j:05d}")
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck").awaitTermination()
    got = spark.read.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(f"{root}/out").collect()
    want = detect_crashes(spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)).collect()
    assert len(want) > 0 and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_clock_guard_keeps_a_future_device_from_moving_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # A made-up device whose clock is ten years ahead, then ordinary readings of another vehicle.
    ahead = row(1000, vehicle="VEH-FUTURE")
    ahead["event_time"] = ahead["event_time"] + dt.timedelta(days=3650)
    # Late rows are judged against the watermark of the batch before, so one batch sits in between.
    batches = [[ahead], [row(1500, vehicle="VEH-2")], [row(2000), row(3000, speed=5)], [sentinel()]]
    write_batches(spark, f"{root}/src", batches)
    guarded = StreamSettings(max_clock_ahead="60 seconds")
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck", settings=guarded).awaitTermination()
    got = spark.read.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(f"{root}/out").collect()
    assert [(r.vehicle_id, r.reason) for r in got] == [("VEH-1", "HARD_DECEL")]


def test_without_the_guard_a_future_device_makes_later_rows_late(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # The same made-up future-clock device as above, with no guard set.
    ahead = row(1000, vehicle="VEH-FUTURE")
    ahead["event_time"] = ahead["event_time"] + dt.timedelta(days=3650)
    write_batches(spark, f"{root}/src", [[ahead], [row(1500, vehicle="VEH-2")], [row(2000), row(3000, speed=5)], [sentinel()]])
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck").awaitTermination()
    got = spark.read.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(f"{root}/out").collect() if os.path.exists(f"{root}/out") else []
    assert got == []


def test_replayed_batch_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    # A try that was broken off before its commit: files without a success marker.
    first.write.parquet(f"{root}/out/part=0/try=broken")
    os.remove(f"{root}/out/part=0/try=broken/_SUCCESS")
    write_part(first, f"{root}/out", 0)
    write_part(first, f"{root}/out", 0)
    write_part(spark.createDataFrame([(3, "c")], "n int, s string"), f"{root}/out", 1)
    assert list(complete_parts(spark, f"{root}/out")) == [0, 1]
    assert sorted(r.n for r in jobs.read_batches(spark, f"{root}/out").collect()) == [1, 2, 3]


class FailingModel:
    """Fails every call; a restarted pipeline must not need it."""

    def generate(self, system_prompt, prompt, request_key):
        raise ConnectionError("provider unreachable")


def failing_model():
    return FailingModel()


def test_pipeline_restart_calls_no_model_for_stored_alerts(spark):
    import sys

    from pyspark import cloudpickle

    from roadsense.operators import enrich

    # The failing model runs in Python workers, which cannot import this test module.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    root = tempfile.mkdtemp(prefix="stream-")
    # A made-up drive with one hard stop, then a swinging engine load.
    rows = [row(0, speed=80), row(1000, speed=20)] + [row(20_000 + 1000 * i, load=(10 if i % 2 else 100), n=i) for i in range(6)]
    write_batches(spark, f"{root}/src", [rows[:4], rows[4:], [sentinel()]])
    agents = {
        "CRASH": enrich.Agent("crash_triage", "CRASH", "m", "made-up standing prompt"),
        "ENGINE": enrich.Agent("engine_triage", "ENGINE", "m", "made-up standing prompt"),
    }
    first = jobs.AlertPipeline(spark, f"{root}/pipe", agents).run(lambda: source(spark, f"{root}/src"))
    before = sorted(map(tuple, first.collect()))
    assert {r[0] for r in before} == {"CRASH", "ENGINE"} and all(r[3] is not None for r in before)
    again = jobs.AlertPipeline(spark, f"{root}/pipe", agents, model_factory=failing_model).run(lambda: source(spark, f"{root}/src"))
    assert sorted(map(tuple, again.collect())) == before


def test_running_pipeline_alerts_on_telemetry_that_arrives_later(spark):
    from roadsense.operators import enrich

    root = tempfile.mkdtemp(prefix="stream-")
    write_batches(spark, f"{root}/src", [[row(0, speed=80)]])
    agents = {kind: enrich.Agent("triage", kind, "m", "made-up standing prompt") for kind in ("CRASH", "ENGINE")}
    settings = FlowSettings(stream=StreamSettings(trigger="0 seconds"))
    pipeline = jobs.AlertPipeline(spark, f"{root}/pipe", agents, settings=settings)
    queries = pipeline.start(lambda: source(spark, f"{root}/src"))
    try:
        for query in queries:
            query.processAllAvailable()
        assert pipeline.feed().count() == 0
        for n, late in enumerate([row(1000, speed=20), sentinel()], 1):
            spark.createDataFrame([late], schemas.TELEMETRY_SCHEMA).coalesce(1).write.parquet(f"{root}/src/part-{n:05d}")
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert [(r.kind, r.vehicle_id) for r in pipeline.feed().collect()] == [("CRASH", "VEH-1")]


def test_current_state_stream_equals_the_batch_job(spark, monkeypatch):
    from roadsense.operators import fleet

    monkeypatch.setattr(jobs, "WHOLE_STATE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="stream-")
    batches = [[row(1000), row(0, vehicle="VEH-2")], [row(500, speed=9)], [row(2000)], [row(3000, vehicle="VEH-3")], [row(4000)]]
    write_batches(spark, f"{root}/src", batches[:3])
    jobs.start_latest_state(source(spark, f"{root}/src"), f"{root}/state", f"{root}/ck").awaitTermination()
    for n, late in enumerate(batches[3:], 3):
        spark.createDataFrame(late, schemas.TELEMETRY_SCHEMA).coalesce(1).write.parquet(f"{root}/src/part-{n:05d}")
    jobs.start_latest_state(source(spark, f"{root}/src"), f"{root}/state", f"{root}/ck").awaitTermination()
    telemetry = spark.createDataFrame([r for batch in batches for r in batch], schemas.TELEMETRY_SCHEMA)
    want = fleet.latest_state(telemetry).select(*fleet.LATEST_STATE_FIELDS)
    got = jobs.read_latest_state(spark, f"{root}/state")
    assert got.count() == want.count() == 3 and got.exceptAll(want).count() == 0


def test_ingest_stream_stores_and_publishes_accepted_events(spark):
    from roadsense.sources.records import write_records

    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up request bodies: one good event, one that breaks the rules, one that is no JSON.
    good = '{"vehicle_id": "V1", "event_time": "2026-06-01T00:00:00Z", "speed_kmph": 10, "engine_load_pct": 5}'
    bodies = [(1, T0, "application/json", good), (2, T0, None, '{"vehicle_id": "V2"}'), (3, T0, None, "{")]
    spark.createDataFrame(bodies, schemas.INGEST_PAYLOAD_SCHEMA).write.parquet(f"{root}/src/a")
    stream = spark.readStream.schema(schemas.INGEST_PAYLOAD_SCHEMA).parquet(f"{root}/src/*/*.parquet")
    jobs.start_telemetry_ingest(stream, f"{root}/out", f"{root}/ck", publish=lambda records: write_records(records, f"{root}/topic")).awaitTermination()
    assert [r.vehicle_id for r in jobs.read_batches(spark, f"{root}/out/telemetry").collect()] == ["V1"]
    assert sorted(r.payload_id for r in jobs.read_batches(spark, f"{root}/out/quarantine").collect()) == [2, 3]
    assert jobs.read_batches(spark, f"{root}/out/receipts").count() == 3
    (sent,) = spark.read.json(f"{root}/topic").collect()
    assert sent.key == "V1" and '"speed_kmph":10.0' in sent.value


def test_ingest_stream_spreads_a_single_file_over_tasks(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up request bodies.
    bodies = [(k, T0, None, f'{{"vehicle_id": "V{k}", "speed_kmph": 10, "engine_load_pct": 5}}') for k in range(64)]
    spark.createDataFrame(bodies, schemas.INGEST_PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{root}/src/a")
    stream = spark.readStream.schema(schemas.INGEST_PAYLOAD_SCHEMA).parquet(f"{root}/src/*/*.parquet")
    jobs.start_telemetry_ingest(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    events = jobs.read_batches(spark, f"{root}/out/telemetry")
    assert sorted(r.payload_id for r in events.collect()) == list(range(64))
    assert len(events.inputFiles()) > 1


drives = st.lists(
    st.tuples(
        st.sampled_from(["VEH-1", "VEH-2"]),
        st.integers(0, 30).map(lambda s: s * 500),
        st.sampled_from([0.0, 20.0, 45.0, 80.0, 85.0]),
        st.sampled_from([(0, 0, 1), (20, 10, 30), (15, 0, 20), None]),
        st.integers(0, 1500),
    ),
    min_size=2,
    max_size=30,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=drives, cuts=st.lists(st.integers(1, 29), max_size=3))
def test_stream_equals_batch_for_disorder_within_the_watermark(spark, readings, cuts):
    # Made-up readings: each arrives up to 1.5 s after its device time, so none is behind a 2 s watermark.
    rows = []
    for n, (vid, ms, speed, accel, delay) in enumerate(readings):
        r = row(ms, speed=speed, accel=accel, vehicle=vid, n=n)
        r["record_time"] = T0 + dt.timedelta(milliseconds=ms + delay)
        rows.append(r)
    rows.sort(key=lambda r: r["record_time"])
    edges = sorted({c for c in cuts if c < len(rows)})
    batches = [rows[a:b] for a, b in zip([0, *edges], [*edges, len(rows)]) if rows[a:b]]
    root = tempfile.mkdtemp(prefix="stream-")
    write_batches(spark, f"{root}/src", batches + [[sentinel()]])
    jobs.start_crash_signals(source(spark, f"{root}/src"), f"{root}/out", f"{root}/ck").awaitTermination()
    got = spark.read.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(f"{root}/out").collect() if os.path.exists(f"{root}/out") else []
    want = detect_crashes(spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
