"""Device firmware records mapped onto the telemetry schema, and judged for ingest.

Firmware sends ``{device_id, vin, timestamp (epoch ms), ignition_status,
metrics{...}, location{...}, accelerometer{...}, diagnostics{...}}`` keyed by
VIN. ``vin`` becomes the vehicle id; metric, location and accelerometer members
map onto the telemetry readings; ``diagnostics.dtc_count`` is dropped since it
is the size of ``active_dtcs``. Each record is judged alone, so the job is one
narrow stage with no shuffle, in batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.functions import json as J

UNPARSEABLE = "<unparseable>"

# Firmware member -> telemetry field, for the numeric metrics.
METRICS = {
    "vehicle_speed_kmh": "speed_kmph",
    "engine_rpm": "engine_rpm",
    "coolant_temp_celsius": "coolant_temp_c",
    "engine_load_percentage": "engine_load_pct",
    "fuel_level_percentage": "fuel_level_pct",
    "battery_voltage": "battery_voltage",
    "mass_air_flow_g_s": "maf_gps",
}
LOCATION = {"latitude": "gps", "longitude": "gps", "heading_degrees": "gps", "gps_speed_kmh": "gps_speed_kmh"}
ACCELEROMETER = {"x_axis": "accel", "y_axis": "accel", "z_axis": "accel"}


def _path(v: Column, *names: str) -> Column:
    for n in names:
        v = J.member(v, n)
    return v


def _number(v: Column) -> Column:
    return F.when(J.is_number(v), F.try_variant_get(v, "$", "double"))


def normalized_columns(v: Column, record_time: Column) -> list[Column]:
    """Telemetry columns of device payload ``v`` (a VARIANT object), plus the device extras."""
    metrics = J.member(v, "metrics")
    location = J.member(v, "location")
    accel = J.member(v, "accelerometer")
    codes = _path(v, "diagnostics", "active_dtcs")
    m = {field: _number(J.member(metrics, name)) for name, field in METRICS.items()}
    millis = F.when(J.is_number(J.member(v, "timestamp")), F.try_variant_get(J.member(v, "timestamp"), "$", "bigint"))
    gps = F.when(
        J.is_object(location),
        F.struct(
            _number(J.member(location, "latitude")).alias("lat"),
            _number(J.member(location, "longitude")).alias("lon"),
            _number(J.member(location, "heading_degrees")).alias("heading"),
            F.lit(None).cast("double").alias("altitude_m"),
        ),
    )
    acc = F.when(
        J.is_object(accel),
        F.struct(*[_number(J.member(accel, a)).alias(n) for a, n in (("x_axis", "x"), ("y_axis", "y"), ("z_axis", "z"))]),
    )
    return [
        J.as_string(J.member(v, "vin")).alias("vehicle_id"),
        F.lit(None).cast("string").alias("event_id"),
        # A time beyond the range of timestamps is null and spares the other records.
        F.timestamp_micros(F.try_multiply(millis, F.lit(1000))).alias("event_time"),
        m["speed_kmph"].alias("speed_kmph"),
        J.as_int(J.member(metrics, "engine_rpm")).alias("engine_rpm"),
        m["engine_load_pct"].alias("engine_load_pct"),
        F.lit(None).cast("double").alias("throttle_pct"),
        m["coolant_temp_c"].alias("coolant_temp_c"),
        F.lit(None).cast("double").alias("intake_air_temp_c"),
        m["maf_gps"].alias("maf_gps"),
        m["fuel_level_pct"].alias("fuel_level_pct"),
        m["battery_voltage"].alias("battery_voltage"),
        F.lit(None).cast("double").alias("odometer_km"),
        F.when(J.is_null_or_absent(codes), F.array().cast("array<string>")).otherwise(J.as_string_array(codes)).alias(
            "dtc_codes"
        ),
        acc.alias("accel"),
        gps.alias("gps"),
        record_time.alias("record_time"),
        J.as_string(J.member(v, "device_id")).alias("device_id"),
        F.when(J.kind(J.member(v, "ignition_status")) == "boolean", F.try_variant_get(J.member(v, "ignition_status"), "$", "boolean")).alias("ignition_status"),
        _number(J.member(location, "gps_speed_kmh")).alias("gps_speed_kmh"),
    ]


def _type_ok(t: Column, number_ok: bool = True) -> Column:
    """A member may be absent or null; when present it must be a JSON number."""
    number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return t.isNull() | (t == "VOID") | F.coalesce(number, F.lit(False))


def record_reasons(v: Column) -> Column:
    """Sorted telemetry field names that fail for a parsed device payload; empty when it is accepted.

    Each nested object and each member's JSON type is computed once.
    """

    def with_parts(p: Column) -> Column:
        metrics, location, accel = p["metrics"], p["location"], p["accel"]

        def with_types(ts: Column) -> Column:
            def number(name: str) -> Column:
                return F.coalesce(ts[name].isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | ts[name].startswith("DECIMAL"), F.lit(False))

            checks: list[tuple[str, Column]] = [
                ("vehicle_id", F.coalesce(ts["vin"] == "STRING", F.lit(False))),
                ("speed_kmph", number("m_vehicle_speed_kmh")),
                ("engine_load_pct", number("m_engine_load_percentage")),
            ]
            for name, field in METRICS.items():
                if field not in ("speed_kmph", "engine_load_pct"):
                    checks.append((field, _type_ok(ts[f"m_{name}"])))
            for name, field in LOCATION.items():
                checks.append((field, _type_ok(ts[f"l_{name}"])))
            for name, field in ACCELEROMETER.items():
                checks.append((field, _type_ok(ts[f"a_{name}"])))
            checks.append(("dtc_codes", J.is_null_or_absent(p["codes"]) | J.is_string_array(p["codes"])))
            failing = F.array_compact(F.array(*[F.when(~ok, F.lit(field)) for field, ok in checks]))
            return F.array_sort(F.array_distinct(failing))

        types = F.struct(
            J.json_type_name(J.member(v, "vin")).alias("vin"),
            *[J.json_type_name(J.member(metrics, n)).alias(f"m_{n}") for n in METRICS],
            *[J.json_type_name(J.member(location, n)).alias(f"l_{n}") for n in LOCATION],
            *[J.json_type_name(J.member(accel, n)).alias(f"a_{n}") for n in ACCELEROMETER],
        )
        return J.bind(types, with_types)

    parts = F.struct(
        J.member(v, "metrics").alias("metrics"),
        J.member(v, "location").alias("location"),
        J.member(v, "accelerometer").alias("accel"),
        _path(v, "diagnostics", "active_dtcs").alias("codes"),
    )
    return J.bind(parts, with_parts)


def judge_device_records(records: DataFrame) -> DataFrame:
    """Normalised columns plus ``reasons`` (empty when accepted), ``record_key`` and raw ``value``."""
    J.keep_last_key(records.sparkSession)
    staged = records.withColumn("_v", J.bind(J.parse_exact(F.col("value")), lambda p: F.when(J.is_object(p), p)))
    reasons = J.bind(
        F.col("_v"), lambda v: F.when(v.isNull(), F.array(F.lit(UNPARSEABLE))).otherwise(record_reasons(v))
    )
    return staged.select(
        *normalized_columns(F.col("_v"), F.col("record_time")),
        reasons.alias("reasons"),
        F.col("record_key"),
        F.col("value"),
    )


def normalize_device_records(records: DataFrame) -> DataFrame:
    """Every record whose value is one JSON object, in the telemetry schema plus device extras."""
    J.keep_last_key(records.sparkSession)
    staged = records.withColumn("_v", J.bind(J.parse_exact(F.col("value")), lambda p: F.when(J.is_object(p), p)))
    return staged.where(F.col("_v").isNotNull()).select(*normalized_columns(F.col("_v"), F.col("record_time")))


NORMALIZED_FIELDS = [
    "vehicle_id", "event_id", "event_time", "speed_kmph", "engine_rpm", "engine_load_pct", "throttle_pct",
    "coolant_temp_c", "intake_air_temp_c", "maf_gps", "fuel_level_pct", "battery_voltage", "odometer_km",
    "dtc_codes", "accel", "gps", "record_time", "device_id", "ignition_status", "gps_speed_kmh",
]


def accepted_device_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0).select(*NORMALIZED_FIELDS)


def device_quarantine(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") > 0).select("record_key", "record_time", "reasons", "value")
