"""Batch scans of the stored topics.

Every reader passes an explicit schema, so a scan never infers types and the
Parquet reader can prune columns and push filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsense import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` (a folder or a ``name.parquet`` file)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed telemetry topic: sixteen event fields plus ``record_time``."""
    return read_table(spark, data_dir, "telemetry_events", schemas.TELEMETRY_SCHEMA)


def read_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request bodies sent to the ingest endpoint."""
    return read_table(spark, data_dir, "ingest_payloads", schemas.INGEST_PAYLOAD_SCHEMA)


def read_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records from the standalone device firmware."""
    return read_table(spark, data_dir, "device_records", schemas.DEVICE_RECORD_SCHEMA)


def read_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both alert topics, with the topic name kept."""
    return read_table(spark, data_dir, "alert_records", schemas.ALERT_RECORD_SCHEMA)


def read_agent_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triage agents: model, standing prompt and attempt limit per signal kind."""
    return read_table(spark, data_dir, "agent_configs", schemas.AGENT_CONFIG_SCHEMA)


def read_stored_signals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored crash and engine signals."""
    return (
        read_table(spark, data_dir, "stored_crash_signals", schemas.CRASH_SIGNAL_SCHEMA),
        read_table(spark, data_dir, "stored_engine_signals", schemas.ENGINE_SIGNAL_SCHEMA),
    )


def read_stored_alerts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored crash and engine alerts."""
    return (
        read_table(spark, data_dir, "stored_crash_alerts", schemas.CRASH_ALERT_SCHEMA),
        read_table(spark, data_dir, "stored_engine_alerts", schemas.ENGINE_ALERT_SCHEMA),
    )
