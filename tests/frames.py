"""Row-multiset comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = ["telemetry_events", "ingest_payloads", "device_records", "alert_records", "agent_configs"]
PROJECT_TABLES += ["stored_crash_signals", "stored_engine_signals", "stored_crash_alerts", "stored_engine_alerts"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A comparable, hashable form: kinds tagged, floats kept raw, structs as sorted items."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v + 0.0)
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (4, v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return (7, tuple(_norm(x) for x in v))
    return (8, str(v))


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list:
    out = []
    for r in rows:
        vals = [r[i] for i in range(len(r))]
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda t: repr(_coarse(t)))


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, df.collect()


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Same rows as the reference SQL, as multisets; doubles equal within 1e-9 (relative or absolute)."""
    cols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    a, b = normalise(srows), normalise(drows)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} reference rows; first differences: {bad[:3]}")
    return len(a)
