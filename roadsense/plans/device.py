"""Device firmware jobs: normalisation, the whole device ingest and its quarantine report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import device
from roadsense.session import cut_lineage, new_run_dir
from roadsense.sources import TableStore, read_device_records


def device_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware payloads in the telemetry schema, every parseable record kept."""
    return device.normalize_device_records(read_device_records(spark, data_dir))


def run_device_ingest(records: DataFrame, store: TableStore) -> None:
    judged = cut_lineage(device.judge_device_records(records))  # both outputs read what is judged once
    store.append(device.accepted_device_rows(judged), "telemetry")
    store.append(device.device_quarantine(judged), "quarantine")


def device_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted device rows appended to the telemetry table; rejects quarantined with reasons."""
    store = TableStore(spark, new_run_dir(spark, "device_ingest"))
    run_device_ingest(read_device_records(spark, data_dir), store)
    return store.read("telemetry")


def device_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device records that cannot become telemetry, with the failing field names."""
    return device.device_quarantine(device.judge_device_records(read_device_records(spark, data_dir)))
