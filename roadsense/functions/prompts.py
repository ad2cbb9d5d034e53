"""Prompt text sent to the triage agents: space-separated ``name=value`` pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column | str) -> Column:
    """A double as decimal text that reads back to the same value; ``null`` when missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("null"))


def crash_prompt() -> Column:
    """vehicle_id, speed_delta, accel_mag and reason of a crash signal."""
    return F.concat(
        F.lit("vehicle_id="), _text("vehicle_id"),
        F.lit(" speed_delta="), number_text("speed_delta"),
        F.lit(" accel_mag="), number_text("accel_mag"),
        F.lit(" reason="), _text("reason"),
    )


def engine_prompt() -> Column:
    """vehicle_id, avg_load, stddev_load, load_range and reason of an engine signal."""
    return F.concat(
        F.lit("vehicle_id="), _text("vehicle_id"),
        F.lit(" avg_load="), number_text("avg_load"),
        F.lit(" stddev_load="), number_text("stddev_load"),
        F.lit(" load_range="), number_text("load_range"),
        F.lit(" reason="), _text("reason"),
    )
