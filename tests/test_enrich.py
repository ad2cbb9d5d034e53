"""Prompts, agent calls with failing and junk models, verdict attempts and rerun reuse."""

import re
import sys
import zlib

from pyspark import cloudpickle

from frames import duck_rows

from roadsense.config import CRASH, ENGINE
from roadsense.operators import enrich
from roadsense.plans import enrich as jobs
from roadsense.plans.sql import reference_sql
from roadsense.session import new_run_dir
from roadsense.sources import read_agent_configs, read_telemetry

# The test models below run in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BrokenModel:
    """Every call fails, as an unreachable provider would."""

    def generate(self, system_prompt, prompt, request_key):
        raise ConnectionError("provider unreachable")


def broken_model():
    return BrokenModel()


class JunkModel:
    """Answers prose (not a verdict) for about a third of the prompts, a verdict for the rest."""

    def generate(self, system_prompt, prompt, request_key):
        if zlib.crc32(prompt.encode()) % 3 == 0:
            return "Sure! Here is my analysis: looks serious."
        return enrich.OfflineTriageModel().generate(system_prompt, prompt, request_key)


def junk_model():
    return JunkModel()


def test_prompt_numbers_read_back(spark, sf001):
    rows = jobs.agent_prompts(spark, sf001).collect()
    cols, ref = duck_rows(sf001, reference_sql("crash_signals"))
    crash_ref = [(r[0], r[4], r[5], r[6]) for r in ref]
    got = []
    for r in rows:
        if r.kind != CRASH:
            continue
        m = re.fullmatch(r"vehicle_id=(.*) speed_delta=(\S+) accel_mag=(\S+) reason=(\S+)", r.prompt)
        assert m, r.prompt
        mag = None if m.group(3) == "null" else float(m.group(3))
        got.append((m.group(1), float(m.group(2)), mag, m.group(4)))
    assert sorted(got, key=repr) == sorted(crash_ref, key=repr)
    assert any(r.kind == ENGINE and " avg_load=" in r.prompt for r in rows)


def test_offline_severity_matches_rules(spark, sf001):
    got = sorted((r.kind, r.vehicle_id, str(r.signal_time), r.severity) for r in jobs.offline_verdicts(spark, sf001).collect())
    _, crash = duck_rows(sf001, reference_sql("crash_signals"))
    _, engine = duck_rows(sf001, reference_sql("engine_signals"))
    want = []
    for vid, t, _s, _p, delta, mag, _reason in crash:
        if (delta <= -40 and mag is not None and mag >= 25) or delta <= -60:
            sev = "CRITICAL"
        elif delta <= -50 or (mag is not None and mag >= 28):
            sev = "HIGH"
        else:
            sev = "MEDIUM"
        want.append((CRASH, vid, str(t.replace(tzinfo=None)), sev))
    for vid, _ws, we, _avg, std, rng, _reason in engine:
        by_std, by_rng = std is not None and std > 15, rng > 40
        sev = "HIGH" if by_std and by_rng else "MEDIUM" if by_rng else "LOW"
        want.append((ENGINE, vid, str(we.replace(tzinfo=None)), sev))
    assert got == sorted(want)


def test_failed_calls_still_give_rows(spark, sf001):
    alerts = jobs.crash_alerts(spark, sf001, broken_model).collect()
    _, crash = duck_rows(sf001, reference_sql("crash_signals"))
    assert len(alerts) == len(crash) > 0
    assert all(a.alert_json is None for a in alerts)


def test_attempt_laws_with_junk_model(spark, sf001):
    rows = jobs.agent_verdict_attempts(spark, sf001, junk_model).collect()
    assert rows and any(not r.valid for r in rows) and any(r.valid for r in rows)
    for r in rows:
        assert 1 <= r.attempts <= 3
        if r.attempts < 3:
            assert r.valid
        if not r.valid:
            assert r.attempts == 3 and r.alert_json.startswith("Sure!")


def test_rerun_reuses_stored_alerts(spark, sf001):
    agents = enrich.load_agents(read_agent_configs(spark, sf001))
    store_dir = new_run_dir(spark, "flow-test")
    first = jobs.AlertFlow(spark, store_dir).run(read_telemetry(spark, sf001), agents).collect()
    # The second run would fail every call; it must make none, since every alert is stored.
    second = jobs.AlertFlow(spark, store_dir, model_factory=broken_model).run(read_telemetry(spark, sf001), agents).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    assert all(r.reply is not None for r in second)


def test_sql_table_function_matches_dataframe_path(spark, sf001):
    from roadsense.operators.crash import detect_crashes

    agent = enrich.load_agents(read_agent_configs(spark, sf001))[CRASH]
    spark.udtf.register("crash_triage", enrich.agent_table_function(agent, enrich.offline_model))
    requests = enrich.crash_requests(detect_crashes(read_telemetry(spark, sf001)))
    requests.createOrReplaceTempView("crash_requests")
    via_sql = spark.sql(
        "SELECT r.vehicle_id, r.signal_time, a.agent_output AS alert_json FROM crash_requests r, "
        "LATERAL crash_triage(r.prompt, r.vehicle_id) a"
    )
    via_df = enrich.run_agent(requests, agent, enrich.offline_model).select("vehicle_id", "signal_time", "alert_json")
    assert via_sql.count() == via_df.count() > 0
    assert via_sql.exceptAll(via_df).count() == 0


def test_concurrent_calls_keep_rows_and_order(spark, sf001):
    from roadsense.operators.crash import detect_crashes

    agent = enrich.load_agents(read_agent_configs(spark, sf001))[CRASH]
    requests = enrich.crash_requests(detect_crashes(read_telemetry(spark, sf001)))
    one = enrich.run_agent(requests, agent, enrich.offline_model).select("vehicle_id", "signal_time", "prompt", "alert_json")
    many = enrich.run_agent(requests, agent, enrich.offline_model, concurrency=4).select(
        "vehicle_id", "signal_time", "prompt", "alert_json"
    )
    assert many.count() == one.count() > 0 and many.exceptAll(one).count() == 0


class StalledModel:
    """Never answers in time, as a hung provider would."""

    def generate(self, system_prompt, prompt, request_key):
        import time

        time.sleep(2.0)
        return "late"


def stalled_model():
    return StalledModel()


def test_stalled_calls_time_out_and_still_give_rows(spark):
    from pyspark.sql import Row

    agent = enrich.Agent("crash_triage", CRASH, "m", "made-up prompt for the test", max_iterations=3)
    requests = spark.createDataFrame([Row(vehicle_id="V1", prompt="vehicle_id=V1 speed_delta=-50.0 accel_mag=1.0 reason=HARD_DECEL")])
    (row,) = enrich.run_agent(requests, agent, stalled_model, call_timeout=0.2).collect()
    assert row.alert_json is None and row.attempts == 3 and "Timeout" in row.error


class HalfStalledModel:
    """Hangs on one vehicle's prompts and answers all others at once."""

    def generate(self, system_prompt, prompt, request_key):
        import time

        if request_key == "V1":
            time.sleep(5.0)
        return "answered"


def half_stalled_model():
    return HalfStalledModel()


def test_a_stalled_call_holds_up_no_other(spark):
    agent = enrich.Agent("crash_triage", CRASH, "m", "made-up prompt for the test", max_iterations=3)
    requests = spark.createDataFrame([("V1", "p"), ("V2", "p"), ("V3", "p")], "vehicle_id string, prompt string").coalesce(1)
    for concurrency in (1, 2):
        got = enrich.run_agent(requests, agent, half_stalled_model, concurrency=concurrency, call_timeout=0.5).collect()
        assert [(r.vehicle_id, r.alert_json, r.attempts) for r in got] == [("V1", None, 3), ("V2", "answered", 1), ("V3", "answered", 1)]


def test_missing_agent_is_named(spark):
    import pytest

    configs = spark.createDataFrame(
        [("crash_triage", CRASH, "m", "made-up standing prompt", 3, ["severity"])],
        "agent_name string, signal_kind string, model_name string, system_prompt string, max_iterations int, output_keys array<string>",
    )
    agents = enrich.load_agents(configs)
    with pytest.raises(KeyError, match="ENGINE"):
        agents[ENGINE]
