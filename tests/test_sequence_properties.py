"""The bucketed sequence operators equal plain per-key scans on random series.

Buckets here are a few seconds wide, so series cross many buckets, empty
buckets and bucket edges; times repeat and tie-breaking ids may be null.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadsense.operators.sequence import running_max, time_rank, with_close_previous, with_previous

T0 = dt.datetime(2026, 6, 1)
SCHEMA = "k string, t timestamp, id string, v double"

readings = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=40_000),
        st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
        st.integers(min_value=0, max_value=9).map(float),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([(k, T0 + dt.timedelta(milliseconds=ms), i, v) for k, ms, i, v in rows], SCHEMA)


def order_key(r):
    k, ms, i, v = r
    return (ms, i is not None, i or "", v)


def brute_previous(rows):
    out = []
    for key in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == key), key=order_key)
        prev = None
        for r in series:
            out.append((r, prev))
            prev = r
    return out


@SETTINGS
@given(rows=readings)
def test_with_previous_equals_a_global_lag(spark, rows):
    got = with_previous(frame(spark, rows), "k", "t", ["t", "id", "v"], ["v", "t"], bucket="3 seconds").collect()
    want = [
        (r[0], r[1], r[2], r[3], None if p is None else p[3], None if p is None else p[1]) for r, p in brute_previous(rows)
    ]
    got_rows = [
        (g.k, int((g.t - T0).total_seconds() * 1000 + 0.5), g.id, g.v, g.prev_v,
         None if g.prev_t is None else int((g.prev_t - T0).total_seconds() * 1000 + 0.5))
        for g in got
    ]
    # Equal order keys are interchangeable, so compare the multiset of (row, predecessor values).
    assert sorted(map(repr, got_rows)) == sorted(map(repr, want))


@SETTINGS
@given(rows=readings)
def test_close_previous_is_exact_for_close_pairs(spark, rows):
    got = with_close_previous(frame(spark, rows), "k", "t", ["t", "id", "v"], ["v", "t"], "1 second", bucket="3 seconds").collect()
    got_close = sorted(
        repr((g.k, int((g.t - T0).total_seconds() * 1000 + 0.5), g.id, g.v, g.prev_v))
        for g in got
        if g.prev_t is not None and (g.t - g.prev_t) <= dt.timedelta(seconds=1)
    )
    want_close = sorted(
        repr((r[0], r[1], r[2], r[3], p[3])) for r, p in brute_previous(rows) if p is not None and r[1] - p[1] <= 1000
    )
    assert got_close == want_close and len(got) == len(rows)
    # Whatever the gap, a predecessor that is returned is the true one.
    from collections import Counter

    def ms(t):
        return int((t - T0).total_seconds() * 1000 + 0.5)

    returned = Counter(repr((g.k, ms(g.t), g.id, g.v, g.prev_v, ms(g.prev_t))) for g in got if g.prev_t is not None)
    true_pairs = Counter(repr((r[0], r[1], r[2], r[3], p[3], p[1])) for r, p in brute_previous(rows) if p is not None)
    assert not (returned - true_pairs)


@SETTINGS
@given(rows=readings)
def test_running_max_and_time_rank(spark, rows):
    df = frame(spark, rows)
    got_max = running_max(df, "k", "t", "v", "m", inclusive=False, bucket="3 seconds").collect()
    got_rank = time_rank(df, "k", "t", bucket="3 seconds").collect()
    for g in got_max:
        ms = int((g.t - T0).total_seconds() * 1000 + 0.5)
        earlier = [r[3] for r in rows if r[0] == g.k and r[1] < ms]
        assert g.m == (max(earlier) if earlier else None)
    for g in got_rank:
        ms = int((g.t - T0).total_seconds() * 1000 + 0.5)
        earlier = [r[1] for r in rows if r[0] == g.k and r[1] < ms]
        assert g.seq == 1 + len(earlier)
        assert g.prev_time == (None if not earlier else T0 + dt.timedelta(milliseconds=max(earlier)))
