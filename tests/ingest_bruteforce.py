"""A plain-Python statement of the ingest rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

DECLARED = [
    "vehicle_id", "event_id", "event_time", "speed_kmph", "engine_rpm", "engine_load_pct", "throttle_pct",
    "coolant_temp_c", "intake_air_temp_c", "maf_gps", "fuel_level_pct", "battery_voltage", "odometer_km",
    "dtc_codes", "accel", "gps",
]
OPTIONAL = ["throttle_pct", "coolant_temp_c", "intake_air_temp_c", "maf_gps", "fuel_level_pct", "battery_voltage", "odometer_km"]
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
MISSING = object()


def parse(body):
    try:
        return True, json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return False, None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def numeric(v):
    return is_num(v) or (isinstance(v, str) and DECIMAL.match(v) is not None)


def errors(e):
    if not isinstance(e, dict):
        return ["<root>"]
    def g(k):
        return e.get(k, MISSING)

    def opt(k, ok):
        return g(k) is MISSING or g(k) is None or ok(g(k))

    bad = []
    if not isinstance(g("vehicle_id"), str):
        bad.append("vehicle_id")
    for k in ("event_id", "event_time"):
        if not opt(k, lambda v: isinstance(v, str)):
            bad.append(k)
    for k in ("speed_kmph", "engine_load_pct"):
        if not numeric(g(k)) or g(k) is MISSING:
            bad.append(k)
    if not opt("engine_rpm", lambda v: is_num(v) and float(v) == math.floor(v)):
        bad.append("engine_rpm")
    for k in OPTIONAL:
        if not opt(k, numeric):
            bad.append(k)
    c = g("dtc_codes")
    if not (c is MISSING or (isinstance(c, list) and all(isinstance(x, str) for x in c))):
        bad.append("dtc_codes")
    if not opt("accel", lambda a: isinstance(a, dict) and all(numeric(a.get(x, MISSING)) and x in a for x in "xyz")):
        bad.append("accel")

    def gps_ok(p):
        if not isinstance(p, dict) or not all(k in p and numeric(p[k]) for k in ("lat", "lon")):
            return False
        return all(p.get(k) is None or numeric(p[k]) for k in ("heading", "altitude_m"))

    if not opt("gps", gps_ok):
        bad.append("gps")
    return sorted(set(bad))


def receipt(body):
    ok, v = parse(body)
    if not ok:
        return "unparseable", 0, 0, []
    elements = v if isinstance(v, list) else [v]
    errs = [errors(e) for e in elements]
    invalid = sum(1 for x in errs if x)
    if not isinstance(v, (list, dict)) or invalid:
        return "rejected", 0, invalid, errs
    return "accepted", len(elements), 0, errs
