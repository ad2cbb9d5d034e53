"""Expressions over telemetry readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def accel_magnitude(accel: Column | str = "accel") -> Column:
    """Length of the acceleration vector in g, gravity included; null without a reading.

    Summed as x*x + y*y + z*z in that order so results agree bit for bit with SQL engines.
    """
    a = F.col(accel) if isinstance(accel, str) else accel
    x, y, z = a.getField("x"), a.getField("y"), a.getField("z")
    return F.sqrt(x * x + y * y + z * z)
