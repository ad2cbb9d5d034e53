"""Kafka topics as sources and sinks.

Spark's Kafka connector must be on the classpath (``spark-sql-kafka``);
credentials and security settings come from the caller as ``kafka.*`` options.
Records are exposed with the same columns as the stored topic tables, so every
operator reads a topic and its stored history alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadsense import schemas
from roadsense.operators.ingest import parse_event_time
from roadsense.sources.records import JSON_OPTIONS


def _reader(spark: SparkSession, streaming: bool):
    return spark.readStream if streaming else spark.read


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str | None = None,
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """topic, record_key, record_time, value from one or more topics, subscribed together.

    ``record_time`` is the broker's record timestamp. The alert consumer reads
    both alert topics this way. By default a stream starts at the latest offset and
    a batch read at the earliest.
    """
    reader = (
        _reader(spark, streaming)
        .format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets or ("latest" if streaming else "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return topic_records(reader.load())


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka's (key, value, topic, timestamp, ...) columns as topic, record_key, record_time, value."""
    return raw.select(
        "topic",
        F.col("key").cast("string").alias("record_key"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("value"),
    )


def telemetry_from_records(records: DataFrame) -> DataFrame:
    """Decode telemetry topic records (value JSON) into the stored telemetry columns.

    ``event_time`` may be any ISO-8601 text; text without a zone is read as UTC.
    """
    as_text = StructType([StructField(f.name, StringType()) if f.name == "event_time" else f for f in schemas.EVENT_SCHEMA.fields])
    decoded = records.select("record_time", F.from_json("value", as_text, JSON_OPTIONS).alias("e")).select("record_time", "e.*")
    return decoded.withColumn("event_time", parse_event_time(F.col("event_time"))).select(*schemas.TELEMETRY_FIELDS)


def read_telemetry_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str = "vehicle_telemetry", streaming: bool = True, **options: str
) -> DataFrame:
    """The telemetry topic decoded with the fixed event schema, plus the broker time as ``record_time``."""
    return telemetry_from_records(read_topics(spark, bootstrap_servers, [topic], streaming=streaming, **options))


def topic_publisher(bootstrap_servers: str, topic: str = "vehicle_telemetry", **options: str) -> Callable[[DataFrame], None]:
    """A function that sends ``key``/``value`` records to a topic, for the ingest jobs' ``publish``."""
    return lambda records: write_topic(records, bootstrap_servers, topic, **options)


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None, **options: str):
    """Write ``key``/``value`` records to a topic: a batch write, or a started stream when ``checkpoint`` is given."""
    if records.isStreaming:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        writer = writer.option("checkpointLocation", checkpoint)
        for k, v in options.items():
            writer = writer.option(k, v)
        return writer.start()
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return None


class KafkaTopic:
    """A topic that jobs write to and read again from its first record."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str = "vehicle_telemetry", **options: str):
        self.spark, self.servers, self.name, self.options = spark, bootstrap_servers, name, options

    def write(self, records: DataFrame) -> None:
        write_topic(records, self.servers, self.name, **self.options)

    def read(self) -> DataFrame:
        return read_topics(self.spark, self.servers, [self.name], "earliest", streaming=False, **self.options)
