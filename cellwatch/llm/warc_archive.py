"""Web archive (WARC 1.1) that stores equal payloads once.

Pages are written as WARC records into compressed files of about ``FILE_BYTES`` payload.
Payloads are equal if their SHA-256 and length are.  Of pages with equal payloads, the one with the smallest page_id becomes a ``response`` record with
the bytes; the others become ``revisit`` records, headers that name it.

Reading yields two tables: the exact header of every record, and the payloads by
digest, each checked against its SHA-1 and length.  A join of the two restores
the original records, payload included.

Defined cases: a null payload counts as empty; rows that repeat a page_id with
the same payload are all responses; line breaks in urls are percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.common import record_batch
from cellwatch.session import run_folder
from cellwatch.sources.tables import read_table

BREAK = "\r\n"
MIN_SHARED_BYTES = 0  # smaller payloads are stored with every record
FILE_BYTES = 64 << 20  # payload of a file, by the mean size of a record
BATCH_BYTES = 4 << 20  # payload read at once
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC headers write it."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, written_at: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, payload)."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.select("*", base32_sha1(F.col("payload")).alias("digest"), F.unhex(F.sha2("payload", 256)).alias("strong"), F.octet_length("payload").alias("bytes"))
    # narrow: only digests and ids are grouped, and only pages that repeat a payload are looked up
    groups = records.where(F.col("bytes") >= min_shared_bytes).groupBy("strong", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = groups.where("n > 1").select(F.col("strong").alias("d"), F.col("bytes").alias("b"), "first")
    records = records.join(shared, (F.col("strong") == F.col("d")) & (F.col("bytes") == F.col("b")), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("first"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes"))),
    ]
    header = F.concat_ws(BREAK, *lines)
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    # the writer ends every row, and so every record, with two line breaks
    text = records.select(F.concat(header, F.lit(2 * BREAK), body).alias("record"))
    mean = pages.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    per_file = max(1, int(FILE_BYTES / max(mean, 1024)))
    text.write.option("lineSep", 2 * BREAK).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


RECORD_SCHEMA = "page_id long, record_type string, refers_to long, digest string, header string, payload binary, payload_bytes long"


def parse_records(file: BinaryIO) -> Iterator[tuple]:
    """The records of one WARC file, read one after another, their digests verified."""
    while line := file.readline():
        lines = []
        while line != b"\r\n":
            if not line:
                raise ValueError("the file ends within a header")
            lines.append(line[:-2].decode("utf-8", "replace"))
            line = file.readline()
        field = dict(line.split(": ", 1) for line in lines[1:])
        length, digest = int(field["Content-Length"]), field["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = file.read(length)
        if field["WARC-Type"] != "response":
            payload = None
        elif len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in record {field['WARC-Record-ID']}")
        page, first = (field.get(name, "").strip("<>").removeprefix(RECORD_ID) for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield int(page) if page else None, field["WARC-Type"], int(first) if first else None, digest, BREAK.join(lines), payload, None if payload is None else length
        file.read(4)  # the two line breaks that end a record


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                for record in parse_records(file):
                    rows.append(record)
                    size += 500 + (record[-1] or 0)
                    if size >= BATCH_BYTES:
                        yield record_batch(rows, RECORD_SCHEMA)
                        rows, size = [], 0
            yield record_batch(rows, RECORD_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as stored; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(_read_files, RECORD_SCHEMA)


def restore_records(records: DataFrame) -> DataFrame:
    """Stored records with their full payloads: headers joined to the payloads
    they refer to."""
    payloads = records.where("payload is not null").select(F.col("page_id").alias("first"), F.col("digest").alias("d"), F.col("payload").alias("shared"), F.col("payload_bytes").alias("shared_bytes"))
    own = records.where("refers_to is null")
    revisits = records.where("refers_to is not null").drop("payload", "payload_bytes")
    restored = revisits.join(payloads.dropDuplicates(["first", "d"]), (F.col("refers_to") == F.col("first")) & (F.col("digest") == F.col("d")), "left")
    return own.unionByName(restored.withColumnsRenamed({"shared": "payload", "shared_bytes": "payload_bytes"}).drop("first", "d"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None, written_at: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive the html of all pages and report each record as read back.

    ``folder`` must not exist yet; without it a new one is made in the shared
    folder."""
    folder = folder or run_folder(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload")), folder, written_at)
    restored = restore_records(read_records(spark, folder))
    return restored.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
