"""Signal enrichment: each signal's prompt goes to a triage agent, whose reply is stored.

An agent is a standing system prompt, a model and an attempt limit. The model
is any object with ``generate(system_prompt, prompt, request_key) -> str``,
made on the executors by a picklable factory, once per partition. Calls run in
``mapInPandas`` over Arrow batches, so only the model call leaves the JVM.

Model replies are not deterministic and a recomputed partition would call the
model again, so callers store the result of ``run_agent`` before anything else
reads it (see ``roadsense.plans.enrich``).
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from roadsense.config import CRASH, ENGINE
from roadsense.functions.prompts import crash_prompt, engine_prompt


# Python workers run this module's code (the call loop and the offline model); ship it by
# value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextModel(Protocol):
    def generate(self, system_prompt: str, prompt: str, request_key: str | None) -> str: ...


ModelFactory = Callable[[], TextModel]


@dataclass(frozen=True)
class Agent:
    """A triage agent: its name, the signal kind it judges, its model and standing prompt."""

    agent_name: str
    signal_kind: str
    model_name: str
    system_prompt: str
    max_iterations: int = 3
    output_keys: tuple[str, ...] = ("severity", "explanation", "recommended_action")


class AgentsByKind(dict):
    """Agents keyed by signal kind; a missing kind is reported by name."""

    def __missing__(self, kind):
        raise KeyError(f"no triage agent is configured for {kind} signals (known: {sorted(self)})")


def load_agents(configs: DataFrame) -> dict[str, Agent]:
    """Agents by signal kind, from the agent configuration table (a handful of rows)."""
    agents = AgentsByKind()
    for r in configs.collect():
        if r.signal_kind in agents:
            raise ValueError(f"two agents configured for {r.signal_kind} signals")
        agents[r.signal_kind] = Agent(
            r.agent_name, r.signal_kind, r.model_name, r.system_prompt, int(r.max_iterations), tuple(r.output_keys or ())
        )
    return agents


def crash_requests(signals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """kind, vehicle_id, signal_time, prompt for crash signals, plus their measured values and ``keep``."""
    return signals.select(
        *keep, F.lit(CRASH).alias("kind"), "vehicle_id", "signal_time", crash_prompt().alias("prompt"),
        "speed_delta", "accel_mag", "reason",
    )


def engine_requests(signals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """kind, vehicle_id, signal_time (the window end), prompt for engine signals, plus ``keep``."""
    return signals.select(
        *keep, F.lit(ENGINE).alias("kind"), "vehicle_id", F.col("window_end").alias("signal_time"),
        engine_prompt().alias("prompt"), "avg_load", "stddev_load", "load_range", "reason",
    )


def prompts(crash_signals: DataFrame, engine_signals: DataFrame) -> DataFrame:
    """kind, vehicle_id, signal_time, prompt for every crash and engine signal."""
    cols = ["kind", "vehicle_id", "signal_time", "prompt"]
    return crash_requests(crash_signals).select(*cols).unionByName(engine_requests(engine_signals).select(*cols))


CALL_FIELDS = [
    StructField("alert_json", StringType()),
    StructField("attempts", IntegerType()),
    StructField("error", StringType()),
]


def answer_within(seconds: float, call: Callable[[], str]) -> str:
    """What ``call`` returns, or TimeoutError after ``seconds``; a stalled call is left to its own thread."""
    outcome: SimpleQueue = SimpleQueue()

    def run() -> None:
        try:
            outcome.put((call(), None))
        except Exception as exc:
            outcome.put((None, exc))

    Thread(target=run, daemon=True).start()
    try:
        reply, error = outcome.get(timeout=seconds)
    except Empty:
        raise TimeoutError(f"no reply within {seconds:g} s") from None
    if error is not None:
        raise error
    return reply


def run_agent(
    requests: DataFrame,
    agent: Agent,
    model_factory: ModelFactory,
    prompt_col: str = "prompt",
    key_col: str = "vehicle_id",
    attempts_done: int = 0,
    max_attempts: int | None = None,
    concurrency: int = 1,
    call_timeout: float | None = None,
) -> DataFrame:
    """Add ``alert_json`` (the raw reply, null when every attempt failed), ``attempts`` and ``error``.

    A call that raises is retried, up to ``max_attempts`` (the agent's
    ``max_iterations`` by default) calls in all. ``attempts_done`` counts calls
    already made for these rows by an earlier pass. With ``concurrency`` above
    one, each task keeps that many calls in flight (the model object must then
    be safe to share between threads); the output order is unchanged. With
    ``call_timeout`` (seconds), an attempt that takes longer counts as failed
    and the next attempt starts; the stalled call is abandoned and holds up no other.
    """
    limit = max_attempts if max_attempts is not None else agent.max_iterations
    system_prompt = agent.system_prompt
    in_schema = requests.schema
    drop = {f.name for f in CALL_FIELDS}
    kept = [f for f in in_schema.fields if f.name not in drop]
    out_schema = StructType(kept + CALL_FIELDS)
    kept_names = [f.name for f in kept]

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def generate(prompt, key):
            if call_timeout is None:
                return model.generate(system_prompt, prompt, key)
            return answer_within(call_timeout, lambda: model.generate(system_prompt, prompt, key))

        def call(prompt, key):
            reply, error, n = None, None, 0
            while n < max(limit - attempts_done, 0):
                n += 1
                try:
                    reply = generate(prompt, key)
                    error = None
                    break
                except Exception as exc:  # any provider failure or timeout counts as one failed attempt
                    error = f"{type(exc).__name__}: {exc}"
            return reply, attempts_done + n, error

        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for batch in batches:
                pairs = list(zip(batch[prompt_col], batch[key_col]))
                results = list(pool.map(lambda pk: call(*pk), pairs)) if pool else [call(p, k) for p, k in pairs]
                replies = [r[0] for r in results]
                attempts = [r[1] for r in results]
                errors = [r[2] for r in results]
                out = batch[kept_names].copy()
                out["alert_json"] = replies
                out["attempts"] = pd.array(attempts, dtype="Int32")
                out["error"] = errors
                yield out
        finally:
            if pool:
                pool.shutdown(wait=True)

    return requests.mapInPandas(call_partition, out_schema)


# ---------------------------------------------------------------------------
# Deterministic offline stand-in model
# ---------------------------------------------------------------------------

_PAIR = re.compile(r"(?:^| )(speed_delta|accel_mag|avg_load|stddev_load|load_range|reason)=(\S*)")

# Fixed verdict wording per severity of the offline stand-in.
_OFFLINE_TEXT = {
    "CRITICAL": ("Crash-level event: a violent stop or impact.", "Contact the driver and dispatch assistance."),
    "HIGH": ("Severe event that may have damaged the vehicle.", "Call the driver and schedule an inspection."),
    "MEDIUM": ("Notable event worth a follow-up.", "Review the trip and monitor the vehicle."),
    "LOW": ("Minor irregularity.", "Keep monitoring."),
}


def _num(values: dict[str, str], name: str) -> float | None:
    try:
        return float(values[name])
    except (KeyError, ValueError):
        return None


def offline_severity(prompt: str) -> str:
    """Severity the offline stand-in gives a prompt; the first matching rule wins.

    Crash: CRITICAL when both crash rules hold or the drop is 60 km/h or more;
    HIGH when the drop is 50 or more or the magnitude 28 or more; else MEDIUM.
    Engine: HIGH when both instability rules hold; MEDIUM for the range rule
    only; LOW for the deviation rule only.
    """
    values = dict(_PAIR.findall(prompt))
    if "speed_delta" in values:
        delta, mag = _num(values, "speed_delta"), _num(values, "accel_mag")
        drop = delta is not None and delta <= -40
        impact = mag is not None and mag >= 25
        if (drop and impact) or (delta is not None and delta <= -60):
            return "CRITICAL"
        if (delta is not None and delta <= -50) or (mag is not None and mag >= 28):
            return "HIGH"
        return "MEDIUM"
    std, rng = _num(values, "stddev_load"), _num(values, "load_range")
    by_std = std is not None and std > 15
    by_range = rng is not None and rng > 40
    if by_std and by_range:
        return "HIGH"
    if by_range:
        return "MEDIUM"
    return "LOW"


class OfflineTriageModel:
    """A deterministic model that answers from the signal values in the prompt.

    It stands in for a model service where none is reachable; it is not a
    safety judgement.
    """

    def generate(self, system_prompt: str, prompt: str, request_key: str | None) -> str:
        severity = offline_severity(prompt)
        explanation, action = _OFFLINE_TEXT[severity]
        return json.dumps({"severity": severity, "explanation": explanation, "recommended_action": action})


def offline_model() -> TextModel:
    return OfflineTriageModel()


def agent_table_function(agent: Agent, model_factory: ModelFactory):
    """A Python table function for SQL users: ``LATERAL <name>(prompt, request_key)``.

    Returns a UDTF class yielding one row (``agent_output``, ``attempts``,
    ``error``) per input row, with the same retries as ``run_agent``. Register
    it with ``spark.udtf.register(name, fn)``; the DataFrame path
    (``run_agent``) is the faster one for large inputs.
    """
    system_prompt, limit = agent.system_prompt, agent.max_iterations

    @udtf(returnType="agent_output string, attempts int, error string", useArrow=True)
    class AgentCall:
        def __init__(self):
            self.model = model_factory()

        def eval(self, prompt: str, request_key: str):
            reply, error, n = None, None, 0
            while n < limit:
                n += 1
                try:
                    reply = self.model.generate(system_prompt, prompt, request_key)
                    error = None
                    break
                except Exception as exc:  # a failed call counts as one attempt
                    error = f"{type(exc).__name__}: {exc}"
            yield reply, n, error

    return AgentCall
