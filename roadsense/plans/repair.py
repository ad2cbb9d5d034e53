"""Jobs on the stored signals and alerts: watch and repair both stages, try other models, and publish alerts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense import schemas
from roadsense.config import CRASH, ENGINE, CallSettings, CrashRules, EngineRules
from roadsense.functions.time import duration_micros, time_bucket
from roadsense.operators import coverage, enrich, quality
from roadsense.operators.crash import detect_crashes
from roadsense.operators.engine import detect_engine_instability
from roadsense.plans.enrich import call_agent, reply_verdict
from roadsense.session import cut_lineage, new_run_dir
from roadsense.sources import TableStore, read_agent_configs, read_stored_alerts, read_stored_signals, read_telemetry
from roadsense.sources.store import TimeRange
from roadsense.streaming.jobs import read_batches, start_alert_publish

#: Calls after which their replies are stored; a run that breaks off loses no more of them.
CALLS_PER_PART = 100_000
#: The time range of everything, in microseconds.
EVER = (-(1 << 62), 1 << 62)


def signal_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and kind: stored signals, and how many of them are alerted, failed or missing."""
    signals = coverage.stored_signals(*read_stored_signals(spark, data_dir))
    return coverage.alert_coverage(signals, coverage.stored_alerts(*read_stored_alerts(spark, data_dir)))


class AlertRepair:
    """Sends stored signals without a usable alert to their agents again.

    New replies are appended to the store's ``alerts`` table, part by part; ``alerts`` of earlier
    releases stay as they are and count too. A run that breaks off keeps the parts it has stored, and
    the next one calls the agents only for what is left.
    """

    def __init__(self, store: TableStore, signals: DataFrame, alerts: DataFrame):
        self.store, self.signals, self.earlier = store, signals, alerts

    def alerts(self) -> DataFrame:
        """All alerts: the earlier ones and those that repairs have added."""
        if not self.store.exists("alerts"):
            return self.earlier
        return self.earlier.unionByName(self.store.read("alerts").select(*self.earlier.columns))

    def pending(self) -> DataFrame:
        """kind, vehicle_id, signal_time, prompt and cause of every signal, each copy, without a usable alert."""
        found = coverage.with_alert_status(self.signals, self.alerts()).where(F.col("status") != coverage.ALERTED)
        return found.select(*coverage.SIGNAL_KEYS, "prompt", F.col("status").alias("cause"))

    def run(self, agents: dict, model_factory, calls: CallSettings = CallSettings(), calls_per_part: int = CALLS_PER_PART) -> DataFrame:
        """Call the agents for all pending signals, and return this run's rows with attempts and errors."""
        run = uuid4().hex
        # The numbers are stored, so a signal stays in its part whatever is computed again.
        pending = cut_lineage(self.pending().withColumn("part", F.monotonically_increasing_id()))
        parts = -(-pending.count() // calls_per_part)
        for part in range(parts):
            for kind in agents:
                requests = pending.where((F.col("kind") == kind) & (F.pmod("part", F.lit(parts)) == part)).drop("part")
                replies = call_agent(requests, agents[kind], model_factory, calls)
                self.store.append(replies.withColumn("run", F.lit(run)), "alerts")
        if not parts:
            return pending.drop("part").selectExpr("*", "string(null) alert_json", "int(null) attempts", "string(null) error")
        return self.store.read("alerts").where(F.col("run") == run).drop("run")


def alert_retry(spark: SparkSession, data_dir: str, model_factory=enrich.offline_model, calls: CallSettings = CallSettings()) -> DataFrame:
    """Every stored signal whose agent call failed or never happened, sent to its agent again."""
    signals = coverage.stored_signals(*read_stored_signals(spark, data_dir))
    alerts = coverage.stored_alerts(*read_stored_alerts(spark, data_dir))
    repair = AlertRepair(TableStore(spark, new_run_dir(spark, "alert_retry")), signals, alerts)
    rows = repair.run(enrich.load_agents(read_agent_configs(spark, data_dir)), model_factory, calls)
    return rows.select(*coverage.SIGNAL_KEYS, "cause", "alert_json")


def reprocess_signals(
    store: TableStore, found: tuple[DataFrame, DataFrame], earlier: tuple[DataFrame, DataFrame], alerts: DataFrame,
    agents: dict, model_factory, calls: CallSettings = CallSettings(),
) -> DataFrame:
    """Put the crash and engine signals ``found`` in the place of all stored ones, and alert those without a usable alert.

    ``earlier`` signals and ``alerts`` come from outside the store; the store's own signals, once there
    are any, take the place of the earlier ones. Returns what changed, and what was alerted before.
    """
    before, after = [], []
    tables = (("crash_signals", "signal_time", schemas.CRASH_SIGNAL_SCHEMA), ("engine_signals", "window_end", schemas.ENGINE_SIGNAL_SCHEMA))
    for (name, time, schema), new, old in zip(tables, found, earlier, strict=True):
        # Parts are never changed, so what is read here stays as it is while new parts replace it.
        before.append(store.read(name, schema) if store.exists(name) else old)
        store.replace(new.select(*schema.names), name, TimeRange(time, *EVER))
        after.append(store.read(name, schema))
    repair = AlertRepair(store, coverage.stored_signals(*after), alerts)
    changes = coverage.signal_changes(coverage.stored_signals(*before), repair.signals, repair.alerts())
    repair.run(agents, model_factory, calls)
    return changes


def signal_reprocess(spark: SparkSession, data_dir: str, model_factory=enrich.offline_model, calls: CallSettings = CallSettings()) -> DataFrame:
    """Signals rebuilt from the telemetry history, with what changed against the stored ones."""
    telemetry = read_telemetry(spark, data_dir)
    found = detect_crashes(telemetry), detect_engine_instability(telemetry)
    alerts = coverage.stored_alerts(*read_stored_alerts(spark, data_dir))
    agents = enrich.load_agents(read_agent_configs(spark, data_dir))
    store = TableStore(spark, new_run_dir(spark, "signal_reprocess"))
    return reprocess_signals(store, found, read_stored_signals(spark, data_dir), alerts, agents, model_factory, calls)


def correct_late_signals(store: TableStore, telemetry: DataFrame, crash: CrashRules = CrashRules(), engine: EngineRules = EngineRules()) -> DataFrame:
    """Correct the store's signals for readings that arrived behind the watermark, and return the corrections.

    The stored signals are those that the detectors raised from all other readings of ``telemetry``
    with a plausible device time. Late readings are few, and change signals only in their own
    engine window and up to ``crash.max_gap`` after it. So the detectors run again on the readings
    around such windows alone, and the tables' rows inside them are replaced. Returns a row for each
    signal withdrawn or added; of an unstable window with late readings both, even if equal.
    """
    width = duration_micros(engine.window)
    if duration_micros(crash.max_gap) > width:
        raise ValueError("the engine window must be at least as long as the largest gap")
    sound = quality.plausible_rows(telemetry)
    late = cut_lineage(quality.late_rows(sound).select("vehicle_id", time_bucket("event_time", width).alias("window")).distinct())

    def around(before: int, after: int) -> DataFrame:
        return late.select("vehicle_id", F.explode(F.sequence(F.col("window") - before, F.col("window") + after)).alias("window")).distinct()

    def inside(rows: DataFrame, time: str, windows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.withColumn("window", time_bucket(time, width)).join(windows, ["vehicle_id", "window"], how).drop("window")

    near = inside(sound, "event_time", around(1, 1))
    first, last = late.agg(F.min("window"), F.max("window")).first()
    changes = []
    for kind, name, time, schema, found, windows in (
        (CRASH, "crash_signals", "signal_time", schemas.CRASH_SIGNAL_SCHEMA, detect_crashes(near, crash), around(0, 1)),
        (ENGINE, "engine_signals", "window_start", schemas.ENGINE_SIGNAL_SCHEMA, detect_engine_instability(near, engine), late),
    ):
        stored = store.read(name, schema)
        # Kept, since sums of the same readings may differ in their last digit when computed again.
        new, old = cut_lineage(inside(found, time, windows).select(*schema.names)), inside(stored, time, windows)
        withdrawn, added = (old.exceptAll(new), new.exceptAll(old)) if kind == CRASH else (old, new)
        changes += [(kind, "WITHDRAWN", withdrawn), (kind, "ADDED", added)]
        if first is not None:
            span = TimeRange(time, first * width, (last + 2) * width)
            store.replace(inside(stored.where(span.holds()), time, windows, "left_anti").unionByName(new), name, span)
    rows = [change.withColumns({"kind": F.lit(kind), "change": F.lit(what)}) for kind, what, change in changes]
    crashes, windows = rows[0].unionByName(rows[1]), rows[2].unionByName(rows[3])
    both = crashes.unionByName(windows.withColumnRenamed("window_end", "signal_time").drop("window_start"), allowMissingColumns=True)
    return both.select(
        "kind", "vehicle_id", "signal_time", "change", "reason", "speed_kmph", "prev_speed", "speed_delta", "accel_mag", "avg_load", "stddev_load", "load_range"
    )


def try_model(store: TableStore, signals: DataFrame, alerts: DataFrame, agents: dict, candidate, calls: CallSettings = CallSettings()) -> DataFrame:
    """The severities of stored alerts next to those that a candidate model gives for the same signals.

    Equal requests are sent once, and the replies go to the store's ``trial_replies``. One row per pair
    of a signal and an alert with a reply.
    """
    answered = alerts.where("alert_json is not null")
    # Copies of a signal have equal prompts; they are counted here and come back after the call.
    copies = signals.join(answered, coverage.SIGNAL_KEYS, "left_semi").groupBy(*coverage.SIGNAL_KEYS, "prompt").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    requests = cut_lineage(copies)
    for kind in agents:
        store.append(call_agent(requests.where(F.col("kind") == kind), agents[kind], candidate, calls), "trial_replies")
    replies = store.read("trial_replies").withColumnRenamed("alert_json", "trial_json")
    tried = reply_verdict(replies, "trial_json").select(*coverage.SIGNAL_KEYS, "trial_json", F.col("severity").alias("trial_severity"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    stored = reply_verdict(answered, "alert_json").select(*coverage.SIGNAL_KEYS, F.col("severity").alias("stored_severity"))
    return tried.join(stored, coverage.SIGNAL_KEYS).select(*coverage.SIGNAL_KEYS, "stored_severity", "trial_severity", "trial_json")


def model_trial(spark: SparkSession, data_dir: str, candidate=enrich.offline_model, calls: CallSettings = CallSettings()) -> DataFrame:
    """Alerted signals sent to another model, to compare its severities with the stored ones before switching."""
    signals = coverage.stored_signals(*read_stored_signals(spark, data_dir))
    alerts = coverage.stored_alerts(*read_stored_alerts(spark, data_dir))
    agents = enrich.load_agents(read_agent_configs(spark, data_dir))
    return try_model(TableStore(spark, new_run_dir(spark, "model_trial")), signals, alerts, agents, candidate, calls)


def alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert on its alert topic as a keyed JSON record: topic, record_key and value."""
    folder = new_run_dir(spark, "alert_publish")
    # Streams read a single file only by a pattern; it also matches a table that is a folder.
    streams = (
        spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
        for name, schema in (("stored_crash_alerts", schemas.CRASH_ALERT_SCHEMA), ("stored_engine_alerts", schemas.ENGINE_ALERT_SCHEMA))
    )
    start_alert_publish(*streams, f"{folder}/alert_topics", f"{folder}/_checkpoint").awaitTermination()
    return read_batches(spark, f"{folder}/alert_topics", "topic string, record_key string, value string")
