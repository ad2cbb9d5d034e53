"""Physical plans: pruned scans, pushed filters, few shuffles and no Python outside the model call."""

import pytest

from roadsense.operators.crash import detect_crashes
from roadsense.operators.engine import detect_engine_instability
from roadsense.plans import alerts, detection, fleet
from roadsense.sources import read_telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df`` (without the initial plan AQE also prints)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_engine_detector_is_one_partial_aggregate_and_one_shuffle(spark, sf001):
    plan = executed_plan(detect_engine_instability(read_telemetry(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_stddev_samp" in plan
    assert "ReadSchema: struct<vehicle_id:string,event_time:timestamp,engine_load_pct:double>" in plan
    assert "PushedFilters: [IsNotNull(event_time)" in plan


def test_crash_detector_is_one_scan_one_shuffle_no_join(spark, sf001):
    plan = executed_plan(detect_crashes(read_telemetry(spark, sf001)))
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan and "BroadcastExchange" not in plan
    assert "gps" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_exact_predecessor_shuffles_readings_once(spark, sf001):
    plan = executed_plan(detection.motion_features_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
    assert "BroadcastExchange" not in plan


def test_backfill_pushes_the_time_range_to_the_scan(spark, sf001):
    start, end = detection.history_span(spark, sf001)
    plan = executed_plan(detection.backfill_crash_signals(read_telemetry(spark, sf001), start, end))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


@pytest.mark.parametrize(
    "job",
    [
        detection.motion_features_report, detection.engine_load_stats_report,
        alerts.alert_feed, alerts.verdict_conformance, fleet.vehicle_sessions,
        fleet.clock_signal_diff, fleet.late_telemetry_rows, fleet.crash_signal_context, fleet.vehicle_latest_state,
    ],
)
def test_no_python_outside_model_calls(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_broker_clock_backfill_prunes_archive_days(spark, sf001, tmp_path):
    from roadsense.config import CrashRules
    from roadsense.plans import fleet

    path = str(tmp_path / "archive")
    fleet.archive_days(read_telemetry(spark, sf001), path)
    archive = fleet.read_archive(spark, path)
    start, end = detection.history_span(spark, sf001)
    rules = CrashRules(time_col="record_time")
    df = detection.backfill_crash_signals(archive, start, end, rules)
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan.split("PartitionFilters:")[1].split("]")[0]
    full = detect_crashes(read_telemetry(spark, sf001), rules)
    from pyspark.sql import functions as F

    want = full.where((F.col("signal_time") >= F.lit(start)) & (F.col("signal_time") < F.lit(end)))
    assert df.count() == want.count() and df.exceptAll(want).count() == 0


def test_no_job_plans_a_cross_join_or_row_python(spark, sf0001):
    from roadsense.cli import JOBS

    for name, job in sorted(JOBS.items()):
        plan = executed_plan(job(spark, sf0001))
        for node in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
            assert node not in plan, (name, node)
