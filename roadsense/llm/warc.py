"""Web archives: write captures as WARC records, and assemble the records of an archive.

A capture is a transaction of three records: the request, the response (or a revisit that names
an earlier response with the same payload) and metadata. The request and the metadata name the
response they belong to in WARC-Concurrent-To. Reading finds the records of every file by their
lengths, and joins them through these names to one nested row for each capture.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.session import cut_lineage, new_run_dir

#: Payload bytes aimed at in one archive file; a file is read by one task.
FILE_BYTES = 16 << 20
_HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_RECORDS = pa.schema(
    [
        *((name, pa.string()) for name in ("record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "payload_digest")),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_RECORDS_DDL = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), *_HEX_TO_BASE32)


def write_archive(pages: DataFrame, path: str, revisit_from_bytes: int = 0) -> None:
    """Write a capture for each page to gzipped WARC files in the new folder ``path``.

    pages: page_id, url and html; other columns are ignored, and null html is an empty payload.
    Of the pages with equal payloads of at least revisit_from_bytes, the one with the largest
    page_id is written as a response and the others as revisits of it. A page without page_id, or
    one that repeats the largest, is a response. Every row is a capture with records of its own.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"), F.uuid().alias("capture"))
    # Stored, since records name each other by the random capture names: a task run again must find the same ones.
    stored = new_run_dir(pages.sparkSession, "page_captures")
    captures.write.option("compression", "zstd").parquet(stored)
    captures = pages.sparkSession.read.parquet(stored)
    firsts = captures.where(F.col("bytes") >= revisit_from_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "capture")).alias("first"))
    firsts = firsts.select("digest", F.col("first.page_id").alias("first_id"), F.col("first.capture").alias("first_capture"))
    joined = captures.join(firsts, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False)))

    response = _name("response", "capture")
    joint = {
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
    }
    request = _record("request", _name("request", "capture"), joint | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/http; msgtype=request")}, F.lit("GET / HTTP/1.1\r\n\r\n"))
    metadata = _record("metadata", _name("metadata", "capture"), joint | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    http = joint | {"Content-Type": F.lit("application/http; msgtype=response"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    full = _record("response", response, http, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), "html"))
    profile = {"WARC-Refers-To": _name("response", "first_capture"), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}
    revisit = _record("revisit", response, http | profile, F.lit("HTTP/1.1 304 Not Modified\r\n\r\n"))

    end = F.lit("\r\n\r\n")
    transaction = F.concat(request, end, F.when(F.col("revisit"), revisit).otherwise(full), end, metadata, F.lit("\r\n"))
    size = captures.agg(F.avg("bytes")).first()[0] or 1
    writer = joined.select(transaction.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES / max(size, 1)))).text(path)


def _name(kind: str, capture: str) -> Column:
    """The identifier of a capture's record of one kind."""
    hexes = F.md5(F.concat(F.lit(f"{kind}/"), F.col(capture)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hexes, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str, name: Column, fields: dict[str, Column], block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), name]
    for field, value in fields.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{field}: "), value), F.lit("")))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files in ``path``, with the digest and size of its payload.

    The payload of an HTTP record is what follows its HTTP header, else the whole block.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_parse_files, _RECORDS_DDL)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for row in _parse(gzip.decompress(content.as_buffer())):
                rows.append(row)
                size += row["payload_bytes"]
                if size > FILE_BYTES // 4:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _parse(data: bytes) -> Iterator[dict]:
    at = data.find(b"WARC/")
    while at >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = body + int(fields["content-length"])
        payload = body
        if fields.get("content-type", "").startswith("application/http"):
            payload = data.index(b"\r\n\r\n", body, end) + 4
        content = data[payload:end]
        yield {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": b32encode(sha1(content).digest()).decode(),
            "payload_bytes": len(content),
            "payload": content,
        }
        at = data.find(b"WARC/", end)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: url, request, response (or revisit) and metadata.

    Each of the three holds a record's id, type, digest, size and payload. Records that nothing
    names are left out, a missing request or metadata record is null, and of records with one
    identifier one is taken.
    """
    record = F.struct("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    answers = F.col("record_type").isin("response", "revisit")
    named = records.withColumn("capture", F.when(answers, F.col("record_id")).when(F.col("record_type").isin("request", "metadata"), F.col("concurrent_to")))
    kinds = {"response": answers, "request": F.col("record_type") == "request", "metadata": F.col("record_type") == "metadata"}
    joined = named.where("capture is not null").groupBy(F.col("capture").alias("record_id")).agg(
        F.first(F.when(answers, F.struct("target_uri")), ignorenulls=True)["target_uri"].alias("url"),
        *(F.first(F.when(of_kind, record), ignorenulls=True).alias(kind) for kind, of_kind in kinds.items()),
    )
    return joined.where("response is not null")


def capture_table(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id) of each capture.

    The payload of a revisit is that of the response it names. Archives are parsed once; of the
    payloads, only those of metadata records, which hold the page_id, take part in the assembly.
    """
    slim = records.withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    own = captures(slim).select(
        "record_id",
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("bigint").alias("page_id"),
        F.col("response.record_type").alias("record_type"),
        # A response names itself here, so that no two rows share a null key.
        F.coalesce("response.refers_to", "record_id").alias("original_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
    )
    own = cut_lineage(own)  # read twice below
    original = own.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to"), F.struct("payload_bytes", "payload_digest").alias("original")
    )
    joined = own.join(original, "original_id", "left")
    return joined.select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias("refers_to"),
    )
