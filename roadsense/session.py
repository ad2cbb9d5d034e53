"""Where jobs keep what they write: stored tables, stream checkpoints and lineage cuts.

Everything lives under one shared folder. It is taken, in this order, from the
``roadsense.store.dir`` setting, from ``spark.checkpoint.dir`` and from the SQL
warehouse folder, all read from the session, so on a cluster the stored stages
land on the shared file system the cluster names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "roadsense.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; named under the warehouse when the session names none."""
    current = spark.sparkContext.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    folder = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables and stream checkpoints that jobs write."""
    root = _conf(spark, STORE_SETTING)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/roadsense"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so retries restart from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
