"""Keyed JSON records for topics: encoding telemetry rows and decoding them back.

The same ``key``/``value`` columns feed Spark's Kafka sink
(``df.write.format("kafka")``) or a JSON folder when no broker is at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense import schemas

# JSON options: keep null fields and write times as ISO-8601 UTC text with milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def encode_records(df: DataFrame, key_col: str = "vehicle_id", fields: list[str] | None = None) -> DataFrame:
    """``key`` (the key column, null when empty) and ``value`` (one JSON object of ``fields``)."""
    cols = fields or schemas.EVENT_FIELDS
    key = F.when(F.col(key_col) != "", F.col(key_col))
    return df.select(key.alias("key"), F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value"))


def decode_records(records: DataFrame, schema=schemas.EVENT_SCHEMA, value_col: str = "value") -> DataFrame:
    """Parse ``value`` with a fixed schema (the inverse of ``encode_records``)."""
    return records.select(F.from_json(F.col(value_col), schema, JSON_OPTIONS).alias("r")).select("r.*")


def write_records(records: DataFrame, path: str) -> None:
    """Append key/value records to a JSON folder (a topic stand-in)."""
    records.write.mode("append").json(path)


class FolderTopic:
    """A topic kept as a folder of JSON records, for use where no broker is at hand."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, records: DataFrame) -> None:
        write_records(records, self.path)

    def read(self) -> DataFrame:
        """record_key, record_time and value of all records from the first on; a record's time is that of its file."""
        rows = self.spark.read.schema("key string, value string").json(self.path)
        return rows.select(F.col("key").alias("record_key"), F.col("_metadata.file_modification_time").alias("record_time"), "value")
