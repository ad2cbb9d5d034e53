"""Tunable settings of the detectors and the alert flow, with the fleet's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# Reason labels written into the signal tables.
HARD_DECEL = "HARD_DECEL"
IMPACT_SPIKE = "IMPACT_SPIKE"
ENGINE_LOAD_INSTABILITY = "ENGINE_LOAD_INSTABILITY"

# Signal kinds as shown in the alert feed.
CRASH = "CRASH"
ENGINE = "ENGINE"

# Names of the two alert topics.
CRASH_ALERTS_TOPIC = "crash_alerts"
ENGINE_ALERTS_TOPIC = "engine_alerts"


@dataclass(frozen=True)
class CrashRules:
    """A crash fires between consecutive readings at most ``max_gap`` apart (inclusive)
    when speed falls by at least ``speed_drop`` km/h or the acceleration magnitude
    reaches ``impact`` g. Both thresholds are inclusive."""

    speed_drop: float = 40.0
    impact: float = 25.0
    max_gap: str = "2 seconds"
    time_col: str = "event_time"


@dataclass(frozen=True)
class EngineRules:
    """A ``window`` of engine load is unstable when its sample deviation exceeds
    ``max_stddev`` or its max-min range exceeds ``max_range``. Both are strict."""

    max_stddev: float = 15.0
    max_range: float = 40.0
    window: str = "10 seconds"
    time_col: str = "event_time"


@dataclass(frozen=True)
class StreamSettings:
    """Event-time watermark delay and trigger settings of the continuous jobs.

    The watermark is global: one device whose clock runs far ahead would make
    the whole fleet's later rows late. ``max_clock_ahead`` (for example
    ``"60 seconds"``) keeps rows whose device time is further ahead of their
    arrival time out of the detectors; report them with the implausible-times
    job. Unset, every timed row is used.
    """

    watermark_delay: str = "2 seconds"
    max_files_per_trigger: int | None = None
    max_clock_ahead: str | None = None
    trigger: str = "10 seconds"


@dataclass(frozen=True)
class CallSettings:
    """How jobs call the text model: requests for each task, calls that a task keeps in
    flight, and seconds after which a call counts as failed (unset: never)."""

    rows_per_task: int = 1_000
    concurrency: int = 1
    timeout: float | None = None


@dataclass(frozen=True)
class FlowSettings:
    """Everything the end-to-end alert flow can be configured with."""

    crash: CrashRules = field(default_factory=CrashRules)
    engine: EngineRules = field(default_factory=EngineRules)
    stream: StreamSettings = field(default_factory=StreamSettings)
    calls: CallSettings = field(default_factory=CallSettings)
