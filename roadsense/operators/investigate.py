"""Signal investigation and tuning: where crashes happened, the readings around them,
threshold sweeps and distributions near the thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.config import HARD_DECEL, IMPACT_SPIKE, CrashRules, EngineRules
from roadsense.functions.telemetry import accel_magnitude
from roadsense.functions.time import diff_ms, duration_micros, micros, time_bucket, utc_day
from roadsense.operators.crash import close_pairs, detect_crashes
from roadsense.operators.engine import engine_load_stats, instability_condition

# Default tuning grids.
SPEED_DROPS = [30.0, 35.0, 40.0, 45.0, 50.0, 60.0]
IMPACTS = [15.0, 20.0, 25.0, 30.0, 35.0]
MAX_STDDEVS = [10.0, 12.5, 15.0, 17.5, 20.0]
MAX_RANGES = [30.0, 35.0, 40.0, 45.0, 50.0]


def crash_locations(telemetry: DataFrame, rules: CrashRules = CrashRules()) -> DataFrame:
    """Crash signals with event_id, position, heading and odometer of the raising reading."""
    return detect_crashes(
        telemetry,
        rules,
        keep=[
            "event_id",
            F.col("gps.lat").alias("lat"),
            F.col("gps.lon").alias("lon"),
            F.col("gps.heading").alias("heading"),
            "odometer_km",
        ],
    )


def crash_context(telemetry: DataFrame, signals: DataFrame, span: str = "10 seconds") -> DataFrame:
    """For each signal, every reading of its vehicle within ``span`` before or after (inclusive).

    A range join cut into ``span``-wide time slices: each signal looks in the
    three slices its interval touches, so the equi-join key is (vehicle, slice)
    and a busy vehicle id is spread across its slices.
    """
    width = duration_micros(span)
    readings = telemetry.where(F.col("event_time").isNotNull()).select(
        "vehicle_id", "event_time", "speed_kmph", "engine_load_pct", accel_magnitude("accel").alias("accel_mag"),
        time_bucket("event_time", width).alias("_slice"),
    )
    base = time_bucket("signal_time", width)
    probes = signals.select(
        F.col("vehicle_id").alias("_vid"), F.col("signal_time"), "reason",
        F.explode(F.array(base - 1, base, base + 1)).alias("_slice"),
    )
    joined = probes.join(
        readings,
        (probes["_vid"] == readings["vehicle_id"]) & (probes["_slice"] == readings["_slice"]),
        "inner",
    ).where(
        (micros("event_time") >= micros("signal_time") - width) & (micros("event_time") <= micros("signal_time") + width)
    )
    return joined.select(
        "vehicle_id", "signal_time", "reason", "event_time", diff_ms("event_time", "signal_time").alias("offset_ms"),
        "speed_kmph", "engine_load_pct", "accel_mag",
    )


def _stack(pairs: list[tuple], names: list[str], values_per_pair: int, df: DataFrame) -> DataFrame:
    parts = []
    for i, pair in enumerate(pairs):
        lits = ", ".join(f"CAST({v} AS DOUBLE)" for v in pair)
        cols = ", ".join(f"_c{i}_{j}" for j in range(values_per_pair))
        parts.append(f"{lits}, {cols}")
    expr = f"stack({len(pairs)}, {', '.join(parts)}) AS ({', '.join(names)})"
    return df.selectExpr(expr)


def crash_threshold_sweep(
    telemetry: DataFrame, speed_drops=SPEED_DROPS, impacts=IMPACTS, max_gap: str = "2 seconds"
) -> DataFrame:
    """Signal counts for every (speed_drop, impact) pair, in one pass with conditional counts."""
    features = close_pairs(telemetry, max_gap)
    close = F.col("prev_time").isNotNull() & ((micros("event_time") - micros("prev_time")) <= duration_micros(max_gap))
    pairs = features.where(close).select("speed_delta", "accel_mag")
    grid = [(d, i) for d in speed_drops for i in impacts]
    aggs = []
    for n, (d, i) in enumerate(grid):
        drop = F.col("speed_delta") <= -d
        hit = F.col("accel_mag") >= i
        aggs += [
            F.count_if(drop | hit).alias(f"_c{n}_0"),
            F.count_if(drop).alias(f"_c{n}_1"),
            F.count_if(~F.coalesce(drop, F.lit(False)) & hit).alias(f"_c{n}_2"),
        ]
    counts = pairs.agg(*aggs)
    return _stack(grid, ["speed_drop", "impact", "signals", "hard_decel", "impact_spike"], 3, counts)


def engine_threshold_sweep(stats: DataFrame, max_stddevs=MAX_STDDEVS, max_ranges=MAX_RANGES) -> DataFrame:
    """Unstable-window counts for every (max_stddev, max_range) pair, in one pass."""
    grid = [(s, r) for s in max_stddevs for r in max_ranges]
    aggs = []
    for n, (s, r) in enumerate(grid):
        by_std = F.col("stddev_load") > s
        by_rng = F.col("load_range") > r
        aggs += [
            F.count_if(by_std | by_rng).alias(f"_c{n}_0"),
            F.count_if(by_std).alias(f"_c{n}_1"),
            F.count_if(by_rng).alias(f"_c{n}_2"),
        ]
    counts = stats.agg(*aggs)
    return _stack(grid, ["max_stddev", "max_range", "windows", "by_stddev", "by_range"], 3, counts)


def speed_delta_histogram(telemetry: DataFrame, width: float = 5.0, max_gap_ms: int = 2000) -> DataFrame:
    """Pairs of close consecutive readings per ``width`` km/h bucket of speed change."""
    # Gaps are whole milliseconds, rounded down, so the longest one is almost a millisecond more.
    pairs = close_pairs(telemetry, f"{max_gap_ms * 1000 + 999} microseconds")
    close = pairs.where((diff_ms("event_time", "prev_time") <= max_gap_ms) & F.col("speed_delta").isNotNull())
    bucket = (F.floor(F.col("speed_delta") / width) * width).cast("double")
    return close.groupBy(bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("pairs"))


def instability_rate(stats: DataFrame, rules: EngineRules = EngineRules()) -> DataFrame:
    """Per vehicle: windows, unstable windows and their share."""
    unstable = (F.col("stddev_load") > rules.max_stddev) | (F.col("load_range") > rules.max_range)
    out = stats.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(unstable).alias("unstable_windows")
    )
    return out.withColumn("unstable_share", F.col("unstable_windows") / F.col("windows"))


def window_code_aggs() -> list:
    """Extra aggregates for engine windows: distinct trouble codes and readings that carry any."""
    return [
        F.collect_set("dtc_codes").alias("_code_lists"),
        F.count_if(F.size("dtc_codes") > 0).alias("coded_readings"),
    ]


def signal_reason_counts(crash: DataFrame, engine: DataFrame) -> DataFrame:
    """kind, vehicle_id, day inputs for daily counts: crashes by signal day, engine by window start."""
    return crash.select(utc_day("signal_time").alias("day"), F.lit("CRASH").alias("kind"), "reason", "vehicle_id").unionByName(
        engine.select(utc_day("window_start").alias("day"), F.lit("ENGINE").alias("kind"), "reason", "vehicle_id")
    )


def top_vehicles(crash: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles ranked by crash signals; every vehicle ranked ``k`` or better, ties kept.

    Ranks come from the small table of distinct counts (its size is at most the
    square root of twice the number of signals), so no task sees all vehicles.
    """
    per_vehicle = crash.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("crash_signals"),
        F.count_if(F.col("reason") == HARD_DECEL).alias("hard_decel"),
        F.count_if(F.col("reason") == IMPACT_SPIKE).alias("impact_spike"),
    )
    levels = per_vehicle.groupBy("crash_signals").agg(F.count(F.lit(1)).alias("_vehicles"))
    higher = Window.orderBy(F.col("crash_signals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select("crash_signals", (F.coalesce(F.sum("_vehicles").over(higher), F.lit(0)) + 1).alias("rank"))
    cut = ranked.where(F.col("rank") <= k)
    return per_vehicle.join(F.broadcast(cut), "crash_signals").select(
        "vehicle_id", "crash_signals", "hard_decel", "impact_spike", F.col("rank").cast("int")
    )


def signal_arrival_lag(telemetry: DataFrame, crash_rules=None, engine_rules=None) -> DataFrame:
    """How long after each signal's time its evidence had arrived, per UTC day and kind.

    A crash signal's evidence is its raising reading (arrival minus device
    time); an engine window's is its last-arriving reading (latest arrival
    minus window end). This is the part of event-to-alert latency that the
    data itself imposes, before any watermark or model time. Quantiles are
    approximate (rank within 0.1% of the group size); counts and maxima exact.
    """
    crash_rules = crash_rules or CrashRules()
    engine_rules = engine_rules or EngineRules()
    crash = detect_crashes(telemetry, crash_rules, keep=["record_time"]).select(
        F.lit("CRASH").alias("kind"), "signal_time", diff_ms("record_time", "signal_time").alias("lag_ms")
    )
    stats = engine_load_stats(
        telemetry, engine_rules.time_col, engine_rules.window, [F.max("record_time").alias("last_arrival")]
    )
    engine = stats.where(instability_condition(engine_rules)).select(
        F.lit("ENGINE").alias("kind"), F.col("window_end").alias("signal_time"),
        diff_ms("last_arrival", "window_end").alias("lag_ms"),
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95], 1000)
    return (
        crash.unionByName(engine)
        .groupBy(utc_day("signal_time").alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("signals"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
        .select("day", "kind", "signals", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"), "max_lag_ms")
    )


def warning_outcomes(telemetry: DataFrame, horizons: tuple[int, ...] = (1, 10, 60, 1440), rules: EngineRules = EngineRules()) -> DataFrame:
    """For each horizon in minutes, how many unstable and stable windows a new fault follows.

    A fault starts when a vehicle reports a trouble code for the first time. Each window meets the
    faults of its vehicle in an equi-join on time buckets as wide as the longest horizon; a bucket
    holds at most one start per code, and no task needs all windows of a vehicle id. Two rows per
    horizon, also without windows.
    """
    minute = duration_micros("1 minute")
    reach = max(horizons) * minute
    coded = telemetry.where(F.col(rules.time_col).isNotNull()).select("vehicle_id", micros(rules.time_col).alias("at"), F.explode("dtc_codes").alias("code"))
    starts = coded.where("code is not null").groupBy("vehicle_id", "code").agg(F.min("at").alias("at"))
    bucket = F.floor(F.col("at") / F.lit(reach)).cast("bigint")
    faults = starts.select("vehicle_id", "at", F.explode(F.array(bucket - 1, bucket)).alias("bucket")).groupBy("vehicle_id", "bucket").agg(F.collect_set("at").alias("starts"))
    windows = engine_load_stats(telemetry, rules.time_col, rules.window).select(
        "vehicle_id", micros("window_end").alias("end"), time_bucket("window_end", reach).alias("bucket"), F.coalesce(instability_condition(rules), F.lit(False)).alias("unstable")
    )
    wait = F.array_min(F.filter("starts", lambda at: at >= F.col("end"))) - F.col("end")
    met = windows.join(faults, ["vehicle_id", "bucket"], "left").select("unstable", wait.alias("wait"))
    rows = [
        F.struct(
            F.lit(horizon).alias("horizon_minutes"), F.lit(unstable).alias("unstable"),
            F.count_if(F.col("unstable") == unstable).alias("windows"),
            F.count_if((F.col("unstable") == unstable) & (F.col("wait") < horizon * minute)).alias("followed"),
        )
        for horizon in horizons
        for unstable in (True, False)
    ]
    return met.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).withColumn("rate", F.try_divide("followed", "windows"))
