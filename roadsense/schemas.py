"""Fixed schemas of the telemetry topic and of the tables the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCEL_TYPE = StructType(
    [StructField("x", DoubleType()), StructField("y", DoubleType()), StructField("z", DoubleType())]
)
GPS_TYPE = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("heading", DoubleType()),
        StructField("altitude_m", DoubleType()),
    ]
)

# The sixteen fields of one telemetry event, in the order devices send them.
EVENT_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("event_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("speed_kmph", DoubleType()),
        StructField("engine_rpm", IntegerType()),
        StructField("engine_load_pct", DoubleType()),
        StructField("throttle_pct", DoubleType()),
        StructField("coolant_temp_c", DoubleType()),
        StructField("intake_air_temp_c", DoubleType()),
        StructField("maf_gps", DoubleType()),
        StructField("fuel_level_pct", DoubleType()),
        StructField("battery_voltage", DoubleType()),
        StructField("odometer_km", DoubleType()),
        StructField("dtc_codes", ArrayType(StringType())),
        StructField("accel", ACCEL_TYPE),
        StructField("gps", GPS_TYPE),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The telemetry topic as stored: the event plus the broker's arrival time.
TELEMETRY_SCHEMA = StructType(EVENT_SCHEMA.fields[:3] + [StructField("record_time", TimestampType())] + EVENT_SCHEMA.fields[3:])
TELEMETRY_FIELDS = [f.name for f in TELEMETRY_SCHEMA.fields]

# Optional double readings of an event (validated as numbers or numeric strings).
OPTIONAL_READINGS = [
    "throttle_pct",
    "coolant_temp_c",
    "intake_air_temp_c",
    "maf_gps",
    "fuel_level_pct",
    "battery_voltage",
    "odometer_km",
]

CRASH_SIGNAL_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("signal_time", TimestampType()),
        StructField("speed_kmph", DoubleType()),
        StructField("prev_speed", DoubleType()),
        StructField("speed_delta", DoubleType()),
        StructField("accel_mag", DoubleType()),
        StructField("reason", StringType()),
    ]
)
CRASH_SIGNAL_FIELDS = [f.name for f in CRASH_SIGNAL_SCHEMA.fields]

ENGINE_SIGNAL_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("avg_load", DoubleType()),
        StructField("stddev_load", DoubleType()),
        StructField("load_range", DoubleType()),
        StructField("reason", StringType()),
    ]
)
ENGINE_SIGNAL_FIELDS = [f.name for f in ENGINE_SIGNAL_SCHEMA.fields]

CRASH_ALERT_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("signal_time", TimestampType()),
        StructField("alert_json", StringType()),
    ]
)
ENGINE_ALERT_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("window_end", TimestampType()),
        StructField("alert_json", StringType()),
    ]
)

INGEST_PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("content_type", StringType()),
        StructField("body", StringType()),
    ]
)
DEVICE_RECORD_SCHEMA = StructType(
    [
        StructField("record_key", StringType()),
        StructField("record_time", TimestampType()),
        StructField("value", StringType()),
    ]
)
ALERT_RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("record_key", StringType()),
        StructField("record_time", TimestampType()),
        StructField("value", StringType()),
    ]
)
AGENT_CONFIG_SCHEMA = StructType(
    [
        StructField("agent_name", StringType()),
        StructField("signal_kind", StringType()),
        StructField("model_name", StringType()),
        StructField("system_prompt", StringType()),
        StructField("max_iterations", IntegerType()),
        StructField("output_keys", ArrayType(StringType())),
    ]
)

EXTRAS_TYPE = MapType(StringType(), StringType())
DEVICE_EXTRA_FIELDS = [
    StructField("record_time", TimestampType()),
    StructField("device_id", StringType()),
    StructField("ignition_status", BooleanType()),
    StructField("gps_speed_kmh", DoubleType()),
]
