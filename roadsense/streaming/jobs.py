"""Continuous jobs: detectors, ingest, device ingest, alert feed, current state,
enrichment and the chained alert pipeline.

Jobs with one output use the exactly-once Parquet file sink, which skips a batch
that it has committed, so no stored alert costs a second model call. Jobs with
several outputs use ``foreachBatch`` and write each micro-batch as the part of that
number: a batch replayed after a restart carries the same number and input, and
writes only the parts that are not complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadsense import schemas
from roadsense.config import CRASH_ALERTS_TOPIC, ENGINE_ALERTS_TOPIC, CallSettings, CrashRules, EngineRules, FlowSettings, StreamSettings
from roadsense.functions import alerts as A
from roadsense.functions.time import duration_micros, micros, time_bucket
from roadsense.operators import alerts as alert_ops
from roadsense.operators import device, enrich, fleet, ingest
from roadsense.plans.enrich import reply_verdict
from roadsense.sources.store import complete_parts, matching_paths, write_part
from roadsense.streaming import detect
from roadsense.streaming.sinks import start_append, start_foreach_batch

LATE_ROWS_SCHEMA = "watermark string, rows_dropped_as_late bigint"
#: Micro-batches between two parts of the current-state table that hold every vehicle.
WHOLE_STATE_EVERY = 100


def plausible_rows(telemetry: DataFrame, settings: StreamSettings) -> DataFrame:
    """The rows allowed to move the watermark: all, or those not too far ahead of arrival."""
    if not settings.max_clock_ahead:
        return telemetry
    ahead = F.unix_micros("event_time") - F.unix_micros("record_time")
    return telemetry.where(F.col("event_time").isNull() | (ahead <= F.lit(duration_micros(settings.max_clock_ahead))))


def start_crash_signals(
    telemetry: DataFrame, sink: str, checkpoint: str, rules: CrashRules = CrashRules(),
    settings: StreamSettings = StreamSettings(), available_now: bool = True,
) -> StreamingQuery:
    """Checkpointed append of crash signals from a telemetry stream."""
    signals = detect.stream_crash_signals(plausible_rows(telemetry, settings), rules, settings.watermark_delay)
    return start_append(signals, sink, checkpoint, available_now, settings.trigger)


def start_engine_signals(
    telemetry: DataFrame, sink: str, checkpoint: str, rules: EngineRules = EngineRules(),
    settings: StreamSettings = StreamSettings(), available_now: bool = True,
) -> StreamingQuery:
    """Checkpointed append of unstable engine windows, each emitted once when it closes."""
    signals = detect.stream_engine_signals(plausible_rows(telemetry, settings), rules, settings.watermark_delay)
    return start_append(signals, sink, checkpoint, available_now, settings.trigger)


def start_engine_stats(
    telemetry: DataFrame, sink: str, checkpoint: str, rules: EngineRules = EngineRules(),
    settings: StreamSettings = StreamSettings(), available_now: bool = True,
) -> StreamingQuery:
    """Checkpointed append of every window's statistics, late rows left out."""
    stats = detect.stream_engine_stats(plausible_rows(telemetry, settings), rules, settings.watermark_delay)
    return start_append(stats, sink, checkpoint, available_now, settings.trigger)


def count_late_rows(
    telemetry: DataFrame, stats: DataFrame, query: StreamingQuery, report: str, rules: EngineRules = EngineRules(),
    settings: StreamSettings = StreamSettings(),
) -> int:
    """How many rows ``start_engine_stats`` dropped as late, exactly and over all its runs.

    telemetry is the stream's input as a table, stats its stored output, and query its latest run.
    A window that ends by the watermark is closed, so each of its rows was either among the readings
    of a stored window or late. (Spark's own figure counts rows that it has already added up.)

    Each run's watermark and count are added to the folder ``report``. A run without new data has no
    watermark of its own and goes by the latest one there.
    """
    spark = telemetry.sparkSession
    reached = [query.lastProgress.eventTime.get("watermark") if query.lastProgress else None]
    if matching_paths(spark, f"{report}/_SUCCESS"):
        reached.append(spark.read.schema(LATE_ROWS_SCHEMA).json(report).agg(F.max("watermark")).first()[0])
    # ISO-8601 texts of one length are ordered like the times they name.
    watermark = max(filter(None, reached), default=None)
    if watermark is None:
        return 0
    width = duration_micros(rules.window)
    window_end = (time_bucket(rules.time_col, width) + 1) * F.lit(width)
    closed = window_end <= micros(F.lit(watermark).cast("timestamp"))
    arrived = plausible_rows(telemetry, settings).agg(F.count_if(closed)).first()[0]
    late = arrived - (stats.agg(F.sum("readings")).first()[0] or 0)
    spark.createDataFrame([(watermark, late)], LATE_ROWS_SCHEMA).write.mode("append").json(report)
    return late


def start_telemetry_ingest(
    payloads: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Ingest request bodies continuously into telemetry, quarantine and receipt tables.

    ``publish`` also gets each micro-batch's accepted events as ``key``/``value`` records, to send
    them to a topic (see ``sources.kafka.topic_publisher``); a replayed batch may send some again.
    """
    # Checking a body costs far more than moving it, and a micro-batch may come in a single file.
    tasks = 2 * payloads.sparkSession.sparkContext.defaultParallelism

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.check_payloads(batch.repartition(tasks)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = ingest.conform_accepted(checked).withColumn("record_key", ingest.record_key(F.col("vehicle_id")))
            if publish:
                publish(ingest.event_records(checked))
            write_part(events, f"{out_dir}/telemetry", batch_id)
            write_part(ingest.rejects(checked), f"{out_dir}/quarantine", batch_id)
            write_part(ingest.receipts(checked), f"{out_dir}/receipts", batch_id)
        finally:
            checked.unpersist()

    return start_foreach_batch(payloads, handle, checkpoint, available_now)


def start_device_ingest(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Normalise and judge firmware records continuously; accepted rows and quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = device.judge_device_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_part(device.accepted_device_rows(judged), f"{out_dir}/telemetry", batch_id)
            write_part(device.device_quarantine(judged), f"{out_dir}/quarantine", batch_id)
        finally:
            judged.unpersist()

    return start_foreach_batch(records, handle, checkpoint, available_now)


def start_alert_feed(alert_records: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Render both alert topics continuously into one feed table."""
    return start_append(alert_ops.alert_feed(alert_records), sink, checkpoint, available_now)


def start_alert_publish(
    crash_alerts: DataFrame, engine_alerts: DataFrame, out: str, checkpoint: str, available_now: bool = True,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Put stored alerts on the alert topics; the next run on the same checkpoint publishes only those stored since.

    Records are kept in the folder ``out``. ``publish`` also gets them as topic, key and value, to send
    them to a broker; a batch that is replayed after a break may send some again.
    """
    records = alert_ops.alert_records(crash_alerts, CRASH_ALERTS_TOPIC, "signal_time").unionByName(
        alert_ops.alert_records(engine_alerts, ENGINE_ALERTS_TOPIC, "window_end")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, out, batch_id)
        if publish:
            publish(batch.withColumnRenamed("record_key", "key"))

    return start_foreach_batch(records, handle, checkpoint, available_now)


def start_latest_state(telemetry: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a current-state table, one row per vehicle, up to date from a telemetry stream.

    The per-vehicle winner and row count live in the state store; no row is
    dropped for lateness. Each micro-batch adds a part with the vehicles that it
    changed, and every hundredth part holds all vehicles, so readers need few parts.
    """
    timed = telemetry.where(F.col("event_time").isNotNull())
    winner = F.struct(
        "event_time", "record_time", "speed_kmph", "engine_load_pct", "fuel_level_pct", "odometer_km",
        F.col("gps.lat").alias("lat"), F.col("gps.lon").alias("lon"), "dtc_codes",
    )
    order = F.struct("event_time", "record_time", "event_id", "speed_kmph", "engine_load_pct")
    state = timed.groupBy("vehicle_id").agg(F.max_by(winner, order).alias("s"), F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("vehicle_id", "s.*", "rows").select(*fleet.LATEST_STATE_FIELDS)
        if batch_id and batch_id % WHOLE_STATE_EVERY == 0:
            stored = _state_parts(batch.sparkSession, state_dir, batch_id)
            table = _newest_state(stored.unionByName(table.withColumn("part", F.lit(batch_id))))
        write_part(table, state_dir, batch_id)

    return start_foreach_batch(state, handle, checkpoint, available_now, output_mode="update")


def _state_parts(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """Rows of the last part that holds all vehicles and of those after it, with their part number."""
    parts = {n: folder for n, folder in complete_parts(spark, state_dir).items() if before is None or n < before}
    if not parts:
        raise FileNotFoundError(f"no complete part of {state_dir}")
    whole = max(parts) // WHOLE_STATE_EVERY * WHOLE_STATE_EVERY
    rows = spark.read.option("basePath", state_dir).parquet(*[folder for n, folder in parts.items() if n >= whole])
    return rows.select(*fleet.LATEST_STATE_FIELDS, "part")


def _newest_state(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("vehicle_id").agg(F.max_by(F.struct(*fleet.LATEST_STATE_FIELDS), "part").alias("s"))
    return newest.select("s.*")


def read_latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-state table: each vehicle's row from the newest complete part that holds it."""
    return _newest_state(_state_parts(spark, state_dir))


def start_alert_enrichment(
    signals: DataFrame, kind: str, agent: enrich.Agent, model_factory, out: str, checkpoint: str,
    available_now: bool = True, trigger: str | None = None, calls: CallSettings = CallSettings(),
) -> StreamingQuery:
    """Send each stored signal to its agent and store the reply; a committed batch is never sent again."""
    to_requests = enrich.crash_requests if kind == "CRASH" else enrich.engine_requests
    replies = enrich.run_agent(to_requests(signals), agent, model_factory, concurrency=calls.concurrency, call_timeout=calls.timeout)
    stored = replies.select("kind", "vehicle_id", "signal_time", "prompt", "alert_json", "attempts", "error")
    return start_append(stored, out, checkpoint, available_now, trigger)


ALERT_CALL_SCHEMA = "kind string, vehicle_id string, signal_time timestamp, prompt string, alert_json string, attempts int, error string"
FEED_SCHEMA = "kind string, vehicle_id string, alert_time timestamp, reply string, severity string, message string"


def rendered_alerts(alerts: DataFrame) -> DataFrame:
    """kind, vehicle_id, alert_time, reply, severity, message for stored agent replies."""
    shown = F.coalesce(F.col("vehicle_id"), F.lit(A.UNKNOWN))
    staged = reply_verdict(alerts, "alert_json").withColumn("icon", A.severity_icon(F.col("severity")))
    return staged.select(
        "kind", "vehicle_id", F.col("signal_time").alias("alert_time"), F.col("alert_json").alias("reply"), "severity",
        A.render_message(F.col("icon"), F.col("kind"), shown, F.col("severity"), F.col("explanation"), F.col("recommended_action")).alias("message"),
    )


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All complete micro-batches of a job with several outputs, as one table."""
    folders = complete_parts(spark, path).values()
    if not folders:
        raise FileNotFoundError(f"no complete part of {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders)


class AlertPipeline:
    """The chained continuous flow: telemetry -> signals -> agents -> alerts -> feed.

    Every stage is its own checkpointed query reading the previous stage's
    stored output as a stream, so stages restart independently and a restart
    never calls the model for a stored alert. ``start`` keeps all stages running
    at once; ``run`` works off what has arrived, stage by stage, and ends.
    """

    def __init__(self, spark: SparkSession, root: str, agents: dict, model_factory=enrich.offline_model,
                 settings: FlowSettings = FlowSettings()):
        self.spark, self.root, self.agents, self.model_factory = spark, root.rstrip("/"), agents, model_factory
        self.settings = settings

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, table: str, schema) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.settings.stream.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.settings.stream.max_files_per_trigger)
        return reader.parquet(self.path(table))

    def start_detectors(self, telemetry_stream_factory, available_now: bool = False) -> list[StreamingQuery]:
        s = self.settings
        return [
            start_crash_signals(telemetry_stream_factory(), self.path("crash_signals"), self.path("_ck/crash_signals"), s.crash, s.stream, available_now),
            start_engine_signals(telemetry_stream_factory(), self.path("engine_signals"), self.path("_ck/engine_signals"), s.engine, s.stream, available_now),
        ]

    def start_agents(self, available_now: bool = False) -> list[StreamingQuery]:
        return [
            start_alert_enrichment(
                self._read(signals, schema), kind, self.agents[kind], self.model_factory, self.path(alerts), self.path(f"_ck/{alerts}"),
                available_now, self.settings.stream.trigger, self.settings.calls,
            )
            for kind, signals, alerts, schema in (
                ("CRASH", "crash_signals", "alerts_crash", schemas.CRASH_SIGNAL_SCHEMA),
                ("ENGINE", "engine_signals", "alerts_engine", schemas.ENGINE_SIGNAL_SCHEMA),
            )
        ]

    def start_feed(self, available_now: bool = False) -> list[StreamingQuery]:
        alerts = self._read("alerts_crash", ALERT_CALL_SCHEMA).unionByName(self._read("alerts_engine", ALERT_CALL_SCHEMA))
        return [start_append(rendered_alerts(alerts), self.path("feed"), self.path("_ck/feed"), available_now, self.settings.stream.trigger)]

    def start(self, telemetry_stream_factory) -> list[StreamingQuery]:
        """Start all stages, in the order of the flow, and return their running queries."""
        return [*self.start_detectors(telemetry_stream_factory), *self.start_agents(), *self.start_feed()]

    def run(self, telemetry_stream_factory) -> DataFrame:
        """Take everything that has arrived through all stages, and return the feed."""
        for stage in (lambda now: self.start_detectors(telemetry_stream_factory, now), self.start_agents, self.start_feed):
            for query in stage(True):
                query.awaitTermination()
        return self.feed()

    def feed(self) -> DataFrame:
        """The alerts rendered so far."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.path("feed"))
