"""Repair of the enrichment stage: only signals without a usable alert reach an agent, also after a break."""

import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from roadsense.operators import coverage, enrich
from roadsense.plans import detection, repair
from roadsense.sources import TableStore, read_agent_configs, read_stored_alerts, read_stored_signals

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Refusing:
    def generate(self, system_prompt, prompt, request_key):
        raise AssertionError("no call was expected")


@pytest.fixture
def tables(spark, sf001):
    signals = coverage.stored_signals(*read_stored_signals(spark, sf001))
    return signals, coverage.stored_alerts(*read_stored_alerts(spark, sf001)), enrich.load_agents(read_agent_configs(spark, sf001))


def test_a_repaired_table_needs_no_second_run(spark, sf001, tables, tmp_path):
    signals, alerts, agents = tables
    before = {r.kind: r for r in coverage.alert_coverage(signals, alerts).groupBy("kind").sum("signals", "failed", "missing").collect()}
    work = repair.AlertRepair(TableStore(spark, str(tmp_path)), signals, alerts)
    causes = {(r.kind, r.cause): r["count"] for r in work.run(agents, enrich.offline_model, calls_per_part=30).groupBy("kind", "cause").count().collect()}
    assert causes == {(kind, cause): r[f"sum({cause.lower()})"] for kind, r in before.items() for cause in ("FAILED", "MISSING") if r[f"sum({cause.lower()})"]}
    after = coverage.alert_coverage(signals, work.alerts()).collect()
    assert all(r.signals == r.alerted for r in after) and sum(r.signals for r in after) == signals.count()
    assert work.run(agents, Refusing).count() == 0
    assert repair.alert_retry(spark, sf001).columns == ["kind", "vehicle_id", "signal_time", "cause", "alert_json"]


def test_a_broken_run_goes_on_where_it_stopped(spark, tables, tmp_path, monkeypatch):
    signals, alerts, agents = tables
    work = repair.AlertRepair(TableStore(spark, str(tmp_path)), signals, alerts)
    due = work.pending().count()
    stored = []

    class Breaking(TableStore):
        def append(self, df, name):
            if len(stored) == 3:
                raise OSError("the run breaks off here")
            super().append(df, name)
            stored.append(df)

    work.store = Breaking(spark, str(tmp_path))
    with pytest.raises(OSError):
        work.run(agents, enrich.offline_model, calls_per_part=20)
    work.store = TableStore(spark, str(tmp_path))
    kept = work.store.read("alerts").count()
    assert 0 < kept < due
    # Copies of a signal share an alert, so the second run may have less to do than what is left.
    assert 0 < work.run(agents, enrich.offline_model).count() <= due - kept
    assert work.pending().count() == 0


def test_failed_calls_are_recorded_and_tried_again(spark, tables, tmp_path):
    signals, alerts, agents = tables
    work = repair.AlertRepair(TableStore(spark, str(tmp_path)), signals, alerts)
    due = work.pending().count()
    failed = work.run(agents, Refusing).collect()
    assert len(failed) == due and all(r.alert_json is None and "no call was expected" in r.error and r.attempts == 3 for r in failed)
    assert {r.cause for r in work.pending().select("cause").distinct().collect()} == {"FAILED"}
    assert work.pending().count() == due


def test_reprocessing_twice_changes_nothing_more(spark, sf001, tables, tmp_path):
    _, alerts, agents = tables
    found = detection.crash_signals(spark, sf001), detection.engine_signals(spark, sf001)
    earlier = read_stored_signals(spark, sf001)
    # Some signals stay: half of the crash signals found are stored already, with other values.
    kept = found[0].where("hash(vehicle_id, signal_time) % 2 = 0").withColumn("speed_delta", F.lit(-99.0)).cache()
    earlier = earlier[0].unionByName(kept), earlier[1]
    store = TableStore(spark, str(tmp_path))
    rows = repair.reprocess_signals(store, found, earlier, alerts, agents, enrich.offline_model).collect()
    count = lambda parts: Counter((r.kind, r.vehicle_id, r.signal_time) for r in coverage.stored_signals(*parts).collect())
    new, old = count(found), count(earlier)
    answered = {(r.kind, r.vehicle_id, r.signal_time) for r in alerts.where("alert_json is not null").collect()}
    change = lambda key: "ADDED" if not old[key] else "KEPT" if new[key] else "REMOVED"
    assert sorted(map(tuple, rows)) == sorted((*k, old[k], new[k], change(k), k in answered) for k in new | old)
    assert {r.change for r in rows} == {"ADDED", "KEPT", "REMOVED"}
    called = Counter((r.kind, r.vehicle_id, r.signal_time) for r in store.read("alerts").collect())
    assert called == Counter({k: n for k, n in new.items() if k not in answered})
    for name, part in (("crash_signals", found[0]), ("engine_signals", found[1])):
        assert sorted(map(str, store.read(name).select(part.columns).collect())) == sorted(map(str, part.collect()))
    again = repair.reprocess_signals(store, found, earlier, alerts, agents, Refusing).collect()
    assert len(again) == len(new) and all(r.change == "KEPT" and r.stored == r.found and r.alerted for r in again)


def test_a_trial_pairs_every_signal_with_its_alerts(spark, tables, tmp_path):
    signals, alerts, agents = tables
    rows = repair.try_model(TableStore(spark, str(tmp_path / "a")), signals, alerts, agents, enrich.offline_model).collect()
    key = lambda r: (r.kind, r.vehicle_id, r.signal_time)
    copies, answers = Counter(map(key, signals.collect())), Counter(map(key, alerts.where("alert_json is not null").collect()))
    assert Counter(map(key, rows)) == Counter({k: n * answers[k] for k, n in copies.items() if answers[k]})
    assert {r.trial_severity for r in rows} <= {"LOW", "MEDIUM", "HIGH", "CRITICAL"} and len({r.stored_severity for r in rows}) > 3
    failed = repair.try_model(TableStore(spark, str(tmp_path / "b")), signals, alerts, agents, Refusing).collect()
    assert {(r.trial_severity, r.trial_json) for r in failed} == {("?", None)}
    assert sorted((*key(r), r.stored_severity) for r in failed) == sorted((*key(r), r.stored_severity) for r in rows)


def test_alerts_are_published_once_and_read_back(spark, sf001, tmp_path):
    import json

    from roadsense import schemas
    from roadsense.operators import alerts as consumer
    from roadsense.streaming import jobs

    crash, engine = read_stored_alerts(spark, sf001)
    published = repair.alert_publish(spark, sf001)
    want = [("crash_alerts", r.vehicle_id, r.alert_json, "signal_time", r.signal_time) for r in crash.collect()]
    want += [("engine_alerts", r.vehicle_id, r.alert_json, "window_end", r.window_end) for r in engine.collect()]
    want = sorted(str((t, v or None, {"vehicle_id": v, "alert_json": a, name: at.isoformat(timespec="milliseconds") + "Z"})) for t, v, a, name, at in want)
    assert sorted(str((r.topic, r.record_key, {k: json.loads(r.value)[k] for k in ("vehicle_id", "alert_json", *({"signal_time", "window_end"} & set(json.loads(r.value))))})) for r in published.collect()) == want
    feed = consumer.parse_alerts(published.selectExpr("*", "timestamp'2026-06-01' AS record_time"))
    assert feed.where("parseable").count() == len(want)

    crash.write.parquet(str(tmp_path / "crash"))
    engine.write.parquet(str(tmp_path / "engine"))
    sent = []
    for more in (0, 2, 0):
        if more:
            crash.limit(more).write.mode("append").parquet(str(tmp_path / "crash"))
        streams = [spark.readStream.schema(s).parquet(str(tmp_path / n)) for n, s in (("crash", schemas.CRASH_ALERT_SCHEMA), ("engine", schemas.ENGINE_ALERT_SCHEMA))]
        jobs.start_alert_publish(*streams, str(tmp_path / "topics"), str(tmp_path / "checkpoint"), publish=lambda rows: sent.append(rows.count())).awaitTermination()
    assert sent == [len(want), 2] and jobs.read_batches(spark, str(tmp_path / "topics")).count() == len(want) + 2
