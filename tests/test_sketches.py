"""Approximate reports stay inside their stated error against exact answers."""

import math
from collections import defaultdict

from frames import duck_rows

from roadsense.plans import fleet


def rank_ok(values, q, got):
    """``got`` is an actual value whose rank lies within 1% of n (at least one position) of the exact rank."""
    s = sorted(values)
    n = len(s)
    exact_rank = max(1, math.ceil(q * n))
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and any(abs(r - exact_rank) <= tol for r in ranks)


def test_speed_quantiles(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT vehicle_id, speed_kmph FROM telemetry_events")
    groups = defaultdict(list)
    for vid, v in rows:
        groups[vid].append(v)
    got = fleet.speed_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.vehicle_id]
        assert r.readings == len(vals) and r.max_speed == max(vals)
        assert rank_ok(vals, 0.5, r.p50_speed) and rank_ok(vals, 0.95, r.p95_speed)


def test_engine_load_quantiles(spark, sf001):
    _, rows = duck_rows(
        sf001, "SELECT vehicle_id, CAST(event_time AS DATE), engine_load_pct FROM telemetry_events WHERE event_time IS NOT NULL"
    )
    groups = defaultdict(list)
    for vid, day, v in rows:
        groups[(vid, day)].append(v)
    got = fleet.engine_load_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.vehicle_id, r.day)]
        assert r.readings == len(vals)
        assert rank_ok(vals, 0.5, r.p50_load) and rank_ok(vals, 0.95, r.p95_load)


def test_lag_quantiles(spark, sf001):
    _, rows = duck_rows(
        sf001,
        "SELECT date_trunc('hour', record_time), CAST(floor((epoch_us(record_time) - epoch_us(event_time)) / 1000) AS BIGINT) "
        "FROM telemetry_events WHERE event_time IS NOT NULL",
    )
    groups = defaultdict(list)
    for h, v in rows:
        groups[h.replace(tzinfo=None)].append(v)
    got = fleet.ingest_lag_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.hour]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms), (0.99, r.p99_lag_ms)):
            assert rank_ok(vals, q, v)


def test_active_vehicles_hourly(spark, sf001):
    _, rows = duck_rows(
        sf001, "SELECT date_trunc('hour', record_time), count(*), count(DISTINCT vehicle_id) FROM telemetry_events GROUP BY 1"
    )
    exact = {h.replace(tzinfo=None): (n, d) for h, n, d in rows}
    got = fleet.active_vehicles_hourly_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.hour]
        assert r.readings == n and r.vehicles_approx <= n and abs(r.vehicles_approx - d) <= 0.05 * d


def test_signal_arrival_lag(spark, sf001):
    from roadsense.plans.sql import reference_sql

    _, crash = duck_rows(
        sf001,
        "WITH s AS (" + reference_sql("crash_signal_locations") + ") SELECT s.signal_time, s.vehicle_id, s.event_id FROM s",
    )
    _, lags = duck_rows(
        sf001,
        "SELECT vehicle_id, event_id, event_time, CAST(floor((epoch_us(record_time) - epoch_us(event_time)) / 1000) AS BIGINT) "
        "FROM telemetry_events WHERE event_time IS NOT NULL",
    )
    by_row = defaultdict(list)
    for vid, eid, et, lag in lags:
        by_row[(vid, eid, et)].append(lag)
    groups = defaultdict(list)
    for t, vid, eid in crash:
        groups[t.date()].append(max(by_row[(vid, eid, t)]) if len(set(by_row[(vid, eid, t)])) == 1 else None)
    got = {r.day: r for r in fleet.signal_arrival_lag(spark, sf001).where("kind = 'CRASH'").collect()}
    assert set(got) == set(groups)
    for day, vals in groups.items():
        r = got[day]
        assert r.signals == len(vals)
        exact = [v for v in vals if v is not None]
        if len(exact) == len(vals):
            assert r.max_lag_ms == max(exact) and rank_ok(exact, 0.5, r.p50_lag_ms) and rank_ok(exact, 0.95, r.p95_lag_ms)
