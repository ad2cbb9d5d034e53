"""Stored stages: the signal, alert, quarantine and archive tables jobs append to.

Each stage writes Parquet through Spark's commit protocol, so a retried task or
a rerun job never leaves half a batch behind, and the next stage reads the
stored rows instead of recomputing them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def complete_parts(spark: SparkSession, path: str, number: int | str = "*") -> dict[int, str]:
    """The folder of each complete part of a table by part number, in rising order."""
    markers = matching_paths(spark, f"{path}/part={number}/try=*/_SUCCESS")
    folders = [marker.rpartition("/")[0] for marker in markers]
    return dict(sorted((int(folder.rpartition("/part=")[2].partition("/")[0]), folder) for folder in folders))


def write_part(df: DataFrame, path: str, number: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as one numbered part of a table, or nothing if that part is complete.

    Each try has a folder of its own, so what a broken-off try left behind is neither read nor deleted.
    """
    if not complete_parts(df.sparkSession, path, number):
        df.write.partitionBy(*partition_by).parquet(f"{path}/part={number}/try={uuid4().hex}")


@dataclass(frozen=True)
class TimeRange:
    """The rows of a table whose ``column`` lies in [start, end), in microseconds since 1970."""

    column: str
    start: int
    end: int

    def holds(self) -> Column:
        at = F.unix_micros(self.column)
        return F.coalesce((at >= self.start) & (at < self.end), F.lit(False))


def _replaced_range(folder: str) -> TimeRange | None:
    """The range that a part replaces, as its folder's name tells."""
    _, _, told = folder.rpartition("/try=")[2].partition(",")
    if not told:
        return None
    column, start, end = told.split(",")
    return TimeRange(column, int(start), int(end))


class TableStore:
    """A folder of named Parquet tables that several jobs write to.

    Every write is a part of its own. A part may replace a time range: readers then leave out what
    older parts hold of that range. So appends and backfills can follow each other in any order, a
    backfill writes its range only, and nothing is deleted. Part numbers follow the clock.
    Rows that a stream's file sink has put into the same folder count as older than all parts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table."""
        self._write(df, name, "")

    def append_new(self, df: DataFrame, name: str, keys: list[str]) -> None:
        """Add the rows whose keys the table does not hold yet, so that a job may be repeated."""
        if self.exists(name):
            df = df.join(self.read(name).select(*keys), keys, "left_anti")
        self.append(df, name)

    def replace(self, df: DataFrame, name: str, replaced: TimeRange) -> None:
        """Put ``df`` in the place of all rows that the table holds of a time range."""
        self._write(df, name, f",{replaced.column},{replaced.start},{replaced.end}")

    def _write(self, df: DataFrame, name: str, told: str) -> None:
        number = max([time.time_ns() // 1000, *(n + 1 for n in self.versions(name))])
        df.write.parquet(f"{self.path(name)}/part={number}/try={uuid4().hex}{told}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """All rows that no later part replaces."""
        parts = complete_parts(self.spark, self.path(name))
        ranges = {number: replaced for number, folder in parts.items() if (replaced := _replaced_range(folder))}
        found = []
        if parts:
            rows = self._reader(schema).option("basePath", self.path(name)).parquet(*parts.values())
            for number, replaced in ranges.items():
                rows = rows.where(~((F.col("part") < number) & replaced.holds()))
            found.append(rows.drop("part", "try"))
        if matching_paths(self.spark, f"{self.path(name)}/_spark_metadata"):
            rows = self._reader(schema).parquet(self.path(name))
            for replaced in ranges.values():
                rows = rows.where(~replaced.holds())
            found.append(rows)
        if not found:
            raise FileNotFoundError(f"no complete part of {self.path(name)}")
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def _reader(self, schema: StructType | None):
        return self.spark.read if schema is None else self.spark.read.schema(schema)

    def exists(self, name: str) -> bool:
        """Whether a table holds a complete part or a stream's rows."""
        return bool(self.versions(name) or matching_paths(self.spark, f"{self.path(name)}/_spark_metadata"))

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete parts of a table, oldest first."""
        return list(complete_parts(self.spark, self.path(name)))

    def read_latest(self, name: str) -> DataFrame:
        """The newest part alone, for tables whose every part holds the whole state."""
        parts = complete_parts(self.spark, self.path(name))
        if not parts:
            raise FileNotFoundError(f"no complete part of {self.path(name)}")
        return self.spark.read.parquet(parts[max(parts)])
