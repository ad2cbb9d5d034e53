"""Alert consumer jobs over the stored records of both alert topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.operators import alerts
from roadsense.sources import read_alert_records


def alert_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, vehicle, severity, icon and text of every alert record, broken verdicts tolerated."""
    return alerts.parse_alerts(read_alert_records(spark, data_dir)).select(*alerts.PARSED_COLUMNS)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alert topics merged into one rendered feed, duplicates kept."""
    return alerts.alert_feed(read_alert_records(spark, data_dir))


def alert_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the consumer cannot fully use, with the first problem found."""
    return alerts.parse_failures(read_alert_records(spark, data_dir))


def verdict_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every verdict checked against the required output keys and severities."""
    return alerts.verdict_conformance(read_alert_records(spark, data_dir))


def alert_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert volume per kind and severity."""
    return alerts.severity_counts(read_alert_records(spark, data_dir))


def latest_alert_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-status board: the newest alert of each vehicle."""
    return alerts.latest_alert_per_vehicle(read_alert_records(spark, data_dir))


def vehicle_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle incident timeline with positions and gaps."""
    return alerts.vehicle_alert_history(read_alert_records(spark, data_dir))


def alert_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records delivered more than once."""
    return alerts.redeliveries(read_alert_records(spark, data_dir))
