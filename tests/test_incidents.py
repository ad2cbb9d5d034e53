"""Incidents and session alerts against plain loops, on rows made up for the test."""

import datetime as dt
import random

from test_crash_cases import T0

from roadsense import schemas
from roadsense.operators import incidents
from roadsense.plans import detection, fleet
from roadsense.sources import read_stored_alerts, read_telemetry


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def crash(vehicle, seconds, delta=-50.0, mag=None):
    return vehicle, at(seconds), 10.0, 60.0, delta, mag, "HARD_DECEL"


def engine(vehicle, start, length=10, load_range=50.0):
    return vehicle, at(start), at(start + length), 50.0, 20.0, load_range, "ENGINE_LOAD_INSTABILITY"


def plain_incidents(crashes, engines, quiet=60):
    signals = [(v, t, t, "C", delta, mag, None) for v, t, _, _, delta, mag, _ in crashes]
    signals += [(v, a, b, "E", None, None, r) for v, a, b, _, _, r, _ in engines]
    groups = []
    for signal in sorted(signals, key=lambda s: (s[0], s[1])):
        if groups and groups[-1][0][0] == signal[0] and signal[1] - max(s[2] for s in groups[-1]) <= dt.timedelta(seconds=quiet):
            groups[-1].append(signal)
        else:
            groups.append([signal])
    known = lambda pick, values: pick((v for v in values if v is not None), default=None)
    return sorted(
        (g[0][0], g[0][1], max(s[2] for s in g), sum(s[3] == "C" for s in g), sum(s[3] == "E" for s in g),
         known(min, [s[4] for s in g]), known(max, [s[5] for s in g]), known(max, [s[6] for s in g])) for g in groups
    )


def found_incidents(spark, crashes, engines):
    rows = incidents.vehicle_incidents(spark.createDataFrame(crashes, schemas.CRASH_SIGNAL_SCHEMA), spark.createDataFrame(engines, schemas.ENGINE_SIGNAL_SCHEMA))
    # Spark gives back naive times of the session's zone, which is UTC in tests.
    return sorted(tuple(x.replace(tzinfo=T0.tzinfo) if isinstance(x, dt.datetime) else x for x in r) for r in rows.collect())


def test_incidents_equal_a_plain_loop(spark):
    # A long window reaches a crash after shorter signals; exactly a minute links, a moment more does not.
    crashes = [crash("A", 100), crash("A", 100), crash("A", 7_000), crash("A", 10_060), crash("A", 10_120.000001), crash("a", 100), crash("B", 0, mag=30.0)]
    engines = [engine("A", 0, 10_000), engine("A", 110), engine("C", 3_590), engine("C", 3_660)]
    rng = random.Random(2)
    for _ in range(400):
        vehicle, start = rng.choice(["UNSET", "V1", "V2"]), rng.randrange(0, 60_000)
        if rng.random() < 0.5:
            crashes.append(crash(vehicle, start, -float(rng.randint(40, 90)), rng.choice([None, float(rng.randint(1, 40))])))
        else:
            engines.append(engine(vehicle, start, rng.choice([10, 10, 4_000]), float(rng.randint(41, 90))))
    assert found_incidents(spark, crashes, engines) == plain_incidents(crashes, engines)


def test_incidents_count_every_signal(spark, sf001):
    telemetry = read_telemetry(spark, sf001)
    total = fleet.vehicle_incidents(spark, sf001).groupBy().sum("crash_signals", "engine_signals").first()
    assert tuple(total) == (detection.detect_crashes(telemetry).count(), detection.detect_engine_instability(telemetry).count())


def test_alerts_at_the_edges_of_sessions(spark):
    sessions = spark.createDataFrame([("V", at(100), at(9_000)), ("V", at(9_500), at(9_500)), ("W", at(0), at(5))], "vehicle_id string, session_start timestamp, session_end timestamp")
    times = {"CRASH": [99.999, 100, 5_000, 9_000, 9_000.001, 9_500], "ENGINE": [100, 100.001, 9_010, 9_010.001, 9_500, 9_510]}
    rows = [(kind, "V", at(s), "HIGH", "", "") for kind, seconds in times.items() for s in seconds] + [("CRASH", "V", at(5_000), "HIGH", "", ""), ("CRASH", "w", at(1), "LOW", "", "")]
    alerts = spark.createDataFrame(rows, "kind string, vehicle_id string, alert_time timestamp, severity string, explanation string, recommended_action string")
    found = {r.session_start.replace(tzinfo=T0.tzinfo): r for r in incidents.session_alerts(sessions, alerts).collect()}
    assert {start: (r.crash_alerts, r.engine_alerts) for start, r in found.items()} == {at(100): (4, 2), at(9_500): (1, 1)}
    listed = [(a.alert_time.replace(tzinfo=T0.tzinfo), a.kind) for a in found[at(100)].alerts]
    assert listed == sorted([(at(s), "CRASH") for s in (100, 5_000, 5_000, 9_000)] + [(at(s), "ENGINE") for s in (100.001, 9_010)])


def test_stored_alerts_meet_their_sessions(spark, sf001):
    sessions = fleet.vehicle_sessions(spark, sf001).collect()
    crash_alerts, engine_alerts = (df.collect() for df in read_stored_alerts(spark, sf001))
    want = {}
    for s in sessions:
        inside = sum(a.vehicle_id == s.vehicle_id and s.session_start <= a.signal_time <= s.session_end for a in crash_alerts)
        over = sum(a.vehicle_id == s.vehicle_id and a.window_end > s.session_start and a.window_end - dt.timedelta(seconds=10) <= s.session_end for a in engine_alerts)
        if inside + over:
            want[s.vehicle_id, s.session_start] = inside, over
    found = fleet.vehicle_trip_alerts(spark, sf001).collect()
    assert {(r.vehicle_id, r.session_start): (r.crash_alerts, r.engine_alerts) for r in found} == want and want
    assert all(len(r.alerts) == r.crash_alerts + r.engine_alerts for r in found)
    assert any(a.severity == "?" for r in found for a in r.alerts)
