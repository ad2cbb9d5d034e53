"""Device normalisation and quarantine reasons agree with plain-Python rules on random payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadsense.operators import device

METRICS = {
    "vehicle_speed_kmh": "speed_kmph", "engine_rpm": "engine_rpm", "coolant_temp_celsius": "coolant_temp_c",
    "engine_load_percentage": "engine_load_pct", "fuel_level_percentage": "fuel_level_pct",
    "battery_voltage": "battery_voltage", "mass_air_flow_g_s": "maf_gps",
}
LOCATION = {"latitude": "gps", "longitude": "gps", "heading_degrees": "gps", "gps_speed_kmh": "gps_speed_kmh"}
ACCEL = {"x_axis": "accel", "y_axis": "accel", "z_axis": "accel"}
MISSING = object()

values = st.one_of(st.none(), st.booleans(), st.integers(-100, 5000), st.floats(-100, 100, allow_nan=False), st.sampled_from(["12", "x"]))


def member_dict(names):
    return st.dictionaries(st.sampled_from(sorted(names)), values, max_size=len(names))


payloads = st.fixed_dictionaries(
    {},
    optional={
        "vin": st.one_of(st.none(), st.sampled_from(["VIN00000000000001", ""]), st.integers(0, 9)),
        "device_id": st.sampled_from(["dev-1", "dev-2"]),
        "timestamp": st.integers(0, 2_000_000_000_000),
        "ignition_status": st.booleans(),
        "metrics": member_dict(METRICS),
        "location": st.one_of(st.none(), member_dict(LOCATION)),
        "accelerometer": st.one_of(st.none(), member_dict(ACCEL)),
        "diagnostics": st.fixed_dictionaries(
            {}, optional={"active_dtcs": st.one_of(st.none(), st.lists(st.sampled_from(["P0301", "C0035"]), max_size=2), st.lists(st.integers(0, 3), min_size=1, max_size=2))}
        ),
    },
)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reasons(o):
    bad = set()
    if not isinstance(o.get("vin"), str):
        bad.add("vehicle_id")
    m = o.get("metrics") if isinstance(o.get("metrics"), dict) else {}
    if not is_num(m.get("vehicle_speed_kmh")):
        bad.add("speed_kmph")
    if not is_num(m.get("engine_load_percentage")):
        bad.add("engine_load_pct")
    for group, names in (("metrics", METRICS), ("location", LOCATION), ("accelerometer", ACCEL)):
        obj = o.get(group) if isinstance(o.get(group), dict) else {}
        for name, field in names.items():
            v = obj.get(name, MISSING)
            if v is not MISSING and v is not None and not is_num(v):
                bad.add(field)
    codes = (o.get("diagnostics") or {}).get("active_dtcs")
    if codes is not None and not (isinstance(codes, list) and all(isinstance(c, str) for c in codes)):
        bad.add("dtc_codes")
    return sorted(bad)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads, min_size=1, max_size=25))
def test_device_rules(spark, batch):
    # Random firmware payloads made up for the test.
    rows = [(None, None, json.dumps(o)) for o in batch]
    df = spark.createDataFrame(rows, "record_key string, record_time timestamp, value string")
    judged = device.judge_device_records(df).collect()
    assert len(judged) == len(batch)
    by_value = {}
    for r in judged:
        by_value.setdefault(r.value, []).append(r)
    for o in batch:
        r = by_value[json.dumps(o)][0]
        assert list(r.reasons) == reasons(o), o
        m = o.get("metrics") if isinstance(o.get("metrics"), dict) else {}
        speed = m.get("vehicle_speed_kmh")
        assert r.speed_kmph == (float(speed) if is_num(speed) else None)
        assert r.vehicle_id == (o["vin"] if isinstance(o.get("vin"), str) else None)
        assert (r.gps is None) == (not isinstance(o.get("location"), dict))
