"""Enrichment jobs: prompts, crash and engine alerts, verdict attempts and the end-to-end flow.

Every job stores its signals before the model is called and stores the model's
replies before anything reads them, so a retried task or a rerun never asks the
model twice for a stored alert and never sees two different replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense import schemas
from roadsense.config import CRASH, ENGINE, CallSettings, FlowSettings
from roadsense.functions import alerts as A
from roadsense.functions import json as J
from roadsense.operators import alerts as alert_ops
from roadsense.operators import enrich
from roadsense.operators.crash import detect_crashes
from roadsense.operators.engine import detect_engine_instability
from roadsense.plans.detection import store_crash_signals, store_engine_signals
from roadsense.session import new_run_dir
from roadsense.sources import TableStore, read_agent_configs, read_alert_records, read_telemetry

CALL_COLUMNS = ["kind", "vehicle_id", "signal_time", "prompt", "alert_json", "attempts", "error"]


def agent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt of every crash and engine signal: kind, vehicle_id, signal_time, prompt."""
    telemetry = read_telemetry(spark, data_dir)
    return enrich.prompts(detect_crashes(telemetry), detect_engine_instability(telemetry))


def call_agent(requests: DataFrame, agent, model_factory, calls: CallSettings, **attempts: int) -> DataFrame:
    """``run_agent`` on stored requests, dealt out by their number and not by how files happen to hold them."""
    tasks = max(1, -(-requests.count() // calls.rows_per_task))
    return enrich.run_agent(
        requests.repartition(tasks), agent, model_factory, concurrency=calls.concurrency, call_timeout=calls.timeout, **attempts
    )


def _enrich_and_store(store: TableStore, table: str, requests: DataFrame, agent, model_factory, settings: CallSettings) -> DataFrame:
    """Call the agent for every request, append the calls to ``table``, record failures, read back."""
    calls = call_agent(requests, agent, model_factory, settings).select(*CALL_COLUMNS)
    store.append(calls, table)
    stored = store.read(table)
    store.append(stored.where(F.col("alert_json").isNull()), table + "_failures")
    return stored


def crash_alerts(
    spark: SparkSession, data_dir: str, model_factory=enrich.offline_model, calls: CallSettings = CallSettings()
) -> DataFrame:
    """Crash signals stored, sent to the crash triage agent, and the replies stored as crash alerts."""
    store = TableStore(spark, new_run_dir(spark, "crash_alerts"))
    agent = enrich.load_agents(read_agent_configs(spark, data_dir))[CRASH]
    signals = store_crash_signals(store, detect_crashes(read_telemetry(spark, data_dir)))
    stored = _enrich_and_store(store, "crash_alerts", enrich.crash_requests(signals), agent, model_factory, calls)
    return stored.select("vehicle_id", "signal_time", "alert_json")


def engine_alerts(
    spark: SparkSession, data_dir: str, model_factory=enrich.offline_model, calls: CallSettings = CallSettings()
) -> DataFrame:
    """Engine signals stored, sent to the engine triage agent, and the replies stored as engine alerts."""
    store = TableStore(spark, new_run_dir(spark, "engine_alerts"))
    agent = enrich.load_agents(read_agent_configs(spark, data_dir))[ENGINE]
    signals = store_engine_signals(store, detect_engine_instability(read_telemetry(spark, data_dir)))
    stored = _enrich_and_store(store, "engine_alerts", enrich.engine_requests(signals), agent, model_factory, calls)
    return stored.select("vehicle_id", F.col("signal_time").alias("window_end"), "alert_json")


def reply_verdict(df: DataFrame, reply_col: str) -> DataFrame:
    """Add severity, explanation and recommended_action read from a raw reply string."""
    J.keep_last_key(df.sparkSession)
    return df.withColumn("_verdict_fields", A.verdict_fields(F.col(reply_col).cast("variant"))).select(
        *df.columns, "_verdict_fields.*"
    )


def offline_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alert jobs run against the deterministic offline stand-in model."""
    crash = crash_alerts(spark, data_dir, enrich.offline_model).select(
        F.lit(CRASH).alias("kind"), "vehicle_id", "signal_time", "alert_json"
    )
    engine = engine_alerts(spark, data_dir, enrich.offline_model).select(
        F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_end").alias("signal_time"), "alert_json"
    )
    return reply_verdict(crash.unionByName(engine), "alert_json").select(
        "kind", "vehicle_id", "signal_time", "severity", "alert_json"
    )


def attempt_verdicts(
    store: TableStore, requests: DataFrame, agents: dict, model_factory, calls: CallSettings = CallSettings()
) -> DataFrame:
    """Ask each request's agent until the reply is a well-formed verdict, at most ``max_iterations`` calls.

    One pass per attempt; each pass is stored before the next reads it. Returns
    kind, vehicle_id, signal_time, prompt, attempts, valid, alert_json.
    """
    J.keep_last_key(store.spark)
    limit = max(a.max_iterations for a in agents.values())
    own_limit = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(a.max_iterations)) for kind, a in agents.items()])
    pending = requests.withColumn("alert_json", F.lit(None).cast("string")).withColumn("attempts", F.lit(0))
    finished = []
    for n in range(1, limit + 1):
        passes = []
        for kind, agent in agents.items():
            if n > agent.max_iterations:
                continue
            rows = pending.where(F.col("kind") == kind).withColumnRenamed("alert_json", "prev_reply")
            called = call_agent(rows.drop("attempts"), agent, model_factory, calls, attempts_done=n - 1, max_attempts=n)
            passes.append(called.withColumn("alert_json", F.coalesce("alert_json", "prev_reply")).drop("prev_reply", "error"))
        if not passes:
            break
        result = passes[0]
        for p in passes[1:]:
            result = result.unionByName(p)
        result = result.withColumn("valid", F.size(alert_ops.reply_problems(F.col("alert_json"))) == 0)
        table = f"attempt_{n}"
        store.append(result, table)
        stored = store.read(table)
        done = stored.where(F.col("valid") | (F.col("attempts") >= own_limit))
        finished.append(done)
        pending = stored.where(~F.col("valid") & (F.col("attempts") < own_limit)).drop("valid")
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out


def agent_verdict_attempts(
    spark: SparkSession, data_dir: str, model_factory=enrich.offline_model, calls: CallSettings = CallSettings()
) -> DataFrame:
    """Per signal: attempts made until a well-formed verdict (at most three), validity and last reply."""
    store = TableStore(spark, new_run_dir(spark, "agent_verdict_attempts"))
    agents = enrich.load_agents(read_agent_configs(spark, data_dir))
    telemetry = read_telemetry(spark, data_dir)
    crash = store_crash_signals(store, detect_crashes(telemetry))
    engine = store_engine_signals(store, detect_engine_instability(telemetry))
    requests = enrich.prompts(crash, engine)
    result = attempt_verdicts(store, requests, agents, model_factory, calls)
    return result.select("kind", "vehicle_id", "signal_time", F.col("attempts").cast("int"), "valid", "alert_json")


class AlertFlow:
    """The batch alert flow over one store: signals, agent calls, stored alerts, rendered feed.

    Each stored signal gets an id when it is written. A rerun over the same
    store (after a failure) reuses the stored signals and every stored alert;
    only signals without an alert are sent to the model. A store holds one run
    over one input: for growing history use the continuous pipeline or a
    backfill range per store. Repeated signals are separate rows
    with their own ids, so each gets its own alert and no group of copies is
    ever gathered in one place.
    """

    def __init__(self, spark: SparkSession, store_dir: str, settings: FlowSettings = FlowSettings(), model_factory=enrich.offline_model):
        self.spark = spark
        self.store = TableStore(spark, store_dir)
        self.settings = settings
        self.model_factory = model_factory

    def detect(self, telemetry: DataFrame) -> DataFrame:
        """Stored signals of both detectors as agent requests (computed and stored on the first run)."""
        if not self.store.exists("crash_signals"):
            crash = detect_crashes(telemetry, self.settings.crash).select(*schemas.CRASH_SIGNAL_FIELDS)
            self.store.append(crash.withColumn("signal_id", F.expr("uuid()")), "crash_signals")
        if not self.store.exists("engine_signals"):
            engine = detect_engine_instability(telemetry, self.settings.engine).select(*schemas.ENGINE_SIGNAL_FIELDS)
            self.store.append(engine.withColumn("signal_id", F.expr("uuid()")), "engine_signals")
        crash = self.store.read("crash_signals")
        engine = self.store.read("engine_signals")
        cols = ["signal_id", "kind", "vehicle_id", "signal_time", "prompt"]
        return enrich.crash_requests(crash, ("signal_id",)).select(*cols).unionByName(
            enrich.engine_requests(engine, ("signal_id",)).select(*cols)
        )

    def enrich(self, requests: DataFrame, agents: dict) -> None:
        """Call the agent for every request without a stored alert and append the replies."""
        if self.store.exists("alerts"):
            requests = requests.join(self.store.read("alerts").select("signal_id"), on="signal_id", how="left_anti")
        for kind, agent in agents.items():
            calls = call_agent(requests.where(F.col("kind") == kind), agent, self.model_factory, self.settings.calls)
            self.store.append(calls.select("signal_id", "kind", "vehicle_id", "signal_time", "prompt", "alert_json", "attempts", "error"), "alerts")

    def feed(self) -> DataFrame:
        alerts = self.store.read("alerts")
        shown = F.coalesce(F.col("vehicle_id"), F.lit(A.UNKNOWN))
        rendered = reply_verdict(alerts, "alert_json").withColumn("icon", A.severity_icon(F.col("severity")))
        return rendered.select(
            "kind",
            "vehicle_id",
            F.col("signal_time").alias("alert_time"),
            F.col("alert_json").alias("reply"),
            "severity",
            A.render_message(F.col("icon"), F.col("kind"), shown, F.col("severity"), F.col("explanation"), F.col("recommended_action")).alias("message"),
        )

    def run(self, telemetry: DataFrame, agents: dict) -> DataFrame:
        self.enrich(self.detect(telemetry), agents)
        return self.feed()


def alerts_end_to_end(spark: SparkSession, data_dir: str, settings: FlowSettings = FlowSettings(), model_factory=enrich.offline_model) -> DataFrame:
    """Telemetry to stored signals, agent verdicts, stored alerts and one rendered feed."""
    flow = AlertFlow(spark, new_run_dir(spark, "alerts_end_to_end"), settings, model_factory)
    agents = enrich.load_agents(read_agent_configs(spark, data_dir))
    return flow.run(read_telemetry(spark, data_dir), agents)


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily match of signals detected from telemetry against alerts seen on the alert topics."""
    telemetry = read_telemetry(spark, data_dir)
    crash = detect_crashes(telemetry).select(F.lit(CRASH).alias("kind"), "vehicle_id", "signal_time")
    engine = detect_engine_instability(telemetry).select(
        F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_end").alias("signal_time")
    )
    keys = alert_ops.alert_signal_keys(read_alert_records(spark, data_dir))
    return alert_ops.reconcile(crash.unionByName(engine), keys)
