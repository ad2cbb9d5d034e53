"""Boundary rules of the fleet and quality reports, on small rows built here."""

import datetime as dt

from roadsense import schemas
from roadsense.operators import fleet, investigate, quality
from roadsense.operators.crash import detect_crashes

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def rows(spark, specs):
    """specs: (vehicle, event_ms or None, record_ms, speed, extra fields)."""
    out = []
    for vid, ems, rms, speed, extra in specs:
        r = {f: None for f in schemas.TELEMETRY_FIELDS}
        r.update(
            vehicle_id=vid,
            event_time=None if ems is None else T0 + dt.timedelta(milliseconds=ems),
            record_time=T0 + dt.timedelta(milliseconds=rms),
            speed_kmph=float(speed), engine_load_pct=50.0, dtc_codes=[],
        )
        r.update(extra)
        out.append(r)
    return spark.createDataFrame(out, schemas.TELEMETRY_SCHEMA)


def test_session_gap_of_exactly_five_minutes_continues(spark):
    five = 5 * 60 * 1000
    df = rows(spark, [("V", 0, 0, 10, {}), ("V", five, five, 20, {}), ("V", 2 * five + 1, 2 * five + 1, 30, {})])
    got = sorted((r.readings, r.max_speed) for r in fleet.sessions(df).collect())
    assert got == [(1, 30.0), (2, 20.0)]


def test_watermark_equality_is_not_late(spark):
    # Arrival order: t=10 s, then t=8 s (exactly watermark 10 - 2 = 8 s), then t=7.999 s.
    df = rows(spark, [("A", 10_000, 1, 0, {}), ("B", 8_000, 2, 0, {}), ("C", 7_999, 3, 0, {})])
    got = [(r.vehicle_id, r.behind_ms) for r in quality.late_rows(df).collect()]
    assert got == [("C", 1)]


def test_rows_arriving_together_do_not_set_each_others_watermark(spark):
    df = rows(spark, [("A", 10_000, 5, 0, {}), ("B", 1_000, 5, 0, {}), ("C", 1_000, 6, 0, {})])
    assert sorted(r.vehicle_id for r in quality.late_rows(df).collect()) == ["C"]


def test_implausible_bounds_are_strict(spark):
    df = rows(
        spark,
        [
            ("ok-ahead", 60_000, 0, 0, {}),
            ("ahead", 60_001, 0, 0, {}),
            ("ok-behind", 0, 7 * 86_400_000, 0, {}),
            ("behind", 0, 7 * 86_400_000 + 1, 0, {}),
            ("null", None, 0, 0, {}),
        ],
    )
    got = sorted((r.vehicle_id, r.issue, r.skew_ms) for r in quality.implausible_times(df).collect())
    assert got == [("ahead", "AHEAD", 60_001), ("behind", "BEHIND", -(7 * 86_400_000 + 1)), ("null", "NULL", None)]


def test_equal_times_count_as_close_pairs(spark):
    df = rows(spark, [("V", 0, 0, 0, {}), ("V", 0, 1, 0, {}), ("V", 2_000, 2, 0, {}), ("V", 4_001, 3, 0, {})])
    (r,) = quality.reporting_gaps(df).collect()
    assert (r.events, r.pairs, r.close_pairs, r.max_gap_ms) == (4, 3, 2, 2001)


def test_context_bounds_are_inclusive(spark):
    df = rows(
        spark,
        [
            ("V", 0, 0, 80, {}), ("V", 10_000, 1, 80, {}), ("V", 11_000, 2, 20, {}),
            ("V", 21_000, 3, 20, {}), ("V", 21_001, 4, 20, {}), ("W", 11_000, 5, 0, {}),
        ],
    )
    signals = detect_crashes(df)
    got = sorted(r.offset_ms for r in investigate.crash_context(df, signals).collect())
    assert got == [-1_000, 0, 10_000]
    df2 = rows(spark, [("V", 1_000, 0, 80, {}), ("V", 2_000, 1, 20, {}), ("V", 12_000, 2, 0, {}), ("V", 12_001, 3, 0, {})])
    got2 = sorted(r.offset_ms for r in investigate.crash_context(df2, detect_crashes(df2)).collect())
    assert got2 == [-1_000, 0, 10_000]


def test_odometer_regression_ties_break_by_event_id_then_reading(spark):
    df = rows(
        spark,
        [
            ("V", 0, 0, 0, {"event_id": "b", "odometer_km": 100.0}),
            ("V", 0, 1, 0, {"event_id": None, "odometer_km": 150.0}),
            ("V", 1_000, 2, 0, {"event_id": "a", "odometer_km": 90.0}),
        ],
    )
    got = sorted((r.odometer_km, r.prev_odometer_km) for r in quality.odometer_regressions(df).collect())
    assert got == [(90.0, 100.0), (100.0, 150.0)]


def test_case_collisions_and_padding(spark):
    df = rows(spark, [("abc-1", 0, 0, 0, {}), ("ABC-1 ", 0, 1, 0, {}), ("", 0, 2, 0, {}), ("xyz", 0, 3, 0, {})])
    got = {r.vehicle_id: list(r.issues) for r in quality.id_anomalies(df).collect()}
    assert got == {"abc-1": ["CASE_COLLISION"], "ABC-1 ": ["CASE_COLLISION", "PADDED"], "": ["EMPTY"]}


def test_archive_of_an_empty_topic_reads_empty(spark, tmp_path):
    from roadsense.plans.fleet import archive_days, read_archive

    empty = spark.createDataFrame([], schemas.TELEMETRY_SCHEMA)
    archive_days(empty, str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).count() == 0


def test_archive_rewrites_only_the_days_given(spark, tmp_path):
    from roadsense.plans.fleet import archive_days, read_archive

    path = str(tmp_path / "archive")
    day1 = rows(spark, [("V", 0, 0, 10, {}), ("V", 1, 1, 11, {})])
    day2 = rows(spark, [("V", 86_400_000, 86_400_000, 20, {})])
    archive_days(day1.unionByName(day2), path)
    archive_days(rows(spark, [("W", 5, 5, 30, {})]), path)
    got = sorted((r.vehicle_id, r.speed_kmph) for r in read_archive(spark, path).collect())
    assert got == [("V", 20.0), ("W", 30.0)]
    archive_days(rows(spark, [("W", 5, 5, 30, {})]), path)
    assert read_archive(spark, path).count() == 2


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path, capsys):
    from roadsense import cli

    assert cli.main(["--list"]) == 0
    assert "crash_signals" in capsys.readouterr().out
    out = str(tmp_path / "engine")
    assert cli.main(["engine_signals", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns[:3] == ["vehicle_id", "window_start", "window_end"]


def crash_rows(spark, *specs):
    return spark.createDataFrame([(v, T0 + dt.timedelta(seconds=s), 1.0, 2.0, -1.0, 1.0, "HARD_DECEL") for v, s in specs], schemas.CRASH_SIGNAL_SCHEMA)


def test_appends_and_backfills_follow_each_other(spark, tmp_path):
    from roadsense.plans.detection import replace_range
    from roadsense.sources import TableStore
    from roadsense.sources.store import complete_parts

    store = TableStore(spark, str(tmp_path / "store"))
    start, end = T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20)

    def stored():
        return sorted(r.vehicle_id for r in store.read("crash_signals", schemas.CRASH_SIGNAL_SCHEMA).collect())

    store.append(crash_rows(spark, ("A", 5), ("B", 10), ("C", 20)), "crash_signals")
    replace_range(store, "crash_signals", crash_rows(spark, ("D", 12)), "signal_time", start, end)
    assert stored() == ["A", "C", "D"]
    store.append(crash_rows(spark, ("E", 15), ("F", 30)), "crash_signals")
    assert stored() == ["A", "C", "D", "E", "F"]
    replace_range(store, "crash_signals", crash_rows(spark), "signal_time", start, end)
    assert stored() == ["A", "C", "F"]
    # A backfill writes its own range and nothing else.
    assert [spark.read.parquet(folder).count() for folder in complete_parts(spark, store.path("crash_signals")).values()] == [3, 1, 2, 0]


def test_a_backfill_replaces_what_a_stream_has_stored(spark, tmp_path):
    from roadsense.plans.detection import replace_range
    from roadsense.sources import TableStore
    from roadsense.streaming.sinks import start_append

    store = TableStore(spark, str(tmp_path / "store"))
    crash_rows(spark, ("A", 5), ("B", 15)).write.parquet(str(tmp_path / "source"))
    stream = spark.readStream.schema(schemas.CRASH_SIGNAL_SCHEMA).parquet(str(tmp_path / "source"))
    start_append(stream, store.path("crash_signals"), str(tmp_path / "checkpoint")).awaitTermination()
    assert store.read("crash_signals").count() == 2
    replace_range(store, "crash_signals", crash_rows(spark, ("C", 16)), "signal_time", T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20))
    crash_rows(spark, ("D", 25)).write.mode("append").parquet(str(tmp_path / "source"))
    start_append(stream, store.path("crash_signals"), str(tmp_path / "checkpoint")).awaitTermination()
    for schema in (None, schemas.CRASH_SIGNAL_SCHEMA):
        assert sorted(r.vehicle_id for r in store.read("crash_signals", schema).collect()) == ["A", "C", "D"]


def test_rows_are_appended_once_by_their_keys(spark, tmp_path):
    from roadsense.sources import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    for rows in ([(1, 0), (1, 1)], [(1, 1), (2, 0)], [(2, 0)]):
        store.append_new(spark.createDataFrame(rows, "payload_id int, position int"), "events", ["payload_id", "position"])
    assert sorted(map(tuple, store.read("events").collect())) == [(1, 0), (1, 1), (2, 0)]


def test_upserting_a_batch_again_changes_nothing(spark, tmp_path):
    from roadsense.plans.fleet import upsert_state
    from roadsense.sources import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    first = fleet.latest_state(rows(spark, [("V", 0, 0, 10, {}), ("V", 5, 5, 20, {}), ("W", 1, 1, 30, {})]))
    second = fleet.latest_state(rows(spark, [("V", 3, 6, 99, {}), ("W", 2, 7, 40, {})]))
    for batch, latest in ((0, first), (0, first), (1, second), (1, second), (0, first)):
        upsert_state(store, latest, batch)
    got = sorted((r.vehicle_id, r.speed_kmph, r.rows) for r in store.read_latest("vehicle_state").collect())
    assert got == [("V", 20.0, 3), ("W", 40.0, 2)]


def test_clock_disagreements_do_not_depend_on_row_order(spark):
    # Two readings tie on the device clock; only their arrival tells which one comes first.
    specs = [("V", 0, 0, 90, {}), ("V", 1000, 9000, 90, {"event_id": "e"}), ("V", 1000, 1500, 90, {"event_id": "e", "gps": (1.0, 2.0, None, None)}), ("V", 2000, 2500, 30, {})]
    answers = {tuple(sorted(map(str, quality.clock_disagreements(rows(spark, order).coalesce(1)).collect()))) for order in (specs, specs[::-1])}
    assert len(answers) == 1
