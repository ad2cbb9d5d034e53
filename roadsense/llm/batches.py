"""How many texts Python gets at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 1_000


def hand_over_fewer_texts(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to 1,000, since documents are long; a lower setting stays."""
    if not 0 < int(spark.conf.get(SETTING)) <= TEXTS:
        spark.conf.set(SETTING, TEXTS)
