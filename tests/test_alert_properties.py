"""The alert consumer agrees with the plain-Python rules on random records."""

import datetime as dt
import json

from alerts_bruteforce import conformance, failure
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadsense.operators import alerts

texts = st.sampled_from(["", " ", "ok", "Überprüfung ✓", "line\nbreak", "42", "null", "[1,2]", '"quoted"'])
severities = st.one_of(st.none(), st.integers(0, 5), st.sampled_from(["LOW", "medium", " High ", "CRITICAL", "urgent", ""]))
verdicts = st.dictionaries(
    st.sampled_from(["severity", "explanation", "recommended_action", "extra"]),
    st.one_of(severities, texts, st.integers(0, 3)),
    max_size=4,
)
alert_json = st.one_of(
    verdicts,
    verdicts.map(json.dumps),
    verdicts.map(lambda v: "Sure: " + json.dumps(v)),
    verdicts.map(lambda v: json.dumps(v) + " thanks"),
    st.one_of(st.none(), texts, st.integers(0, 9), st.lists(st.integers(0, 3), max_size=2)),
)
records = st.one_of(
    st.fixed_dictionaries(
        {"vehicle_id": st.one_of(st.none(), st.sampled_from(["V1", "", "v 2"]), st.integers(0, 9))},
        optional={"alert_json": alert_json, "signal_time": st.just("2026-06-01T00:00:00.000Z")},
    ).map(json.dumps),
    st.sampled_from(["not json", "", "[1, 2]", '{"vehicle_id": "V1"} tail']),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(records, min_size=1, max_size=25))
def test_consumer_matches_the_rules(spark, values):
    # Random records made up for the test.
    t0 = dt.datetime(2026, 6, 1)
    rows = [("crash_alerts" if i % 2 else "engine_alerts", None, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, record_key string, record_time timestamp, value string")
    feed = {r.record_time: r for r in alerts.render_alerts(alerts.parse_alerts(df)).collect()}
    fails = {r.record_time: r.problem for r in alerts.parse_failures(df).collect()}
    conf = {r.record_time: list(r.problems) for r in alerts.verdict_conformance(df).collect()}
    for topic, _, t, value in rows:
        assert feed[t].parseable == (failure(value) != "RECORD_NOT_OBJECT"), value
        assert feed[t].kind == ("CRASH" if topic == "crash_alerts" else "ENGINE")
        assert fails.get(t) == failure(value), value
        assert conf.get(t) == conformance(value), value
