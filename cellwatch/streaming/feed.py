"""The live feed: result messages to map-and-table records, and the table of
newest records kept up to date as messages arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.operators.feed import FEED_COLUMNS, decode_messages, feed_records, located, unreadable
from cellwatch.operators.latest import latest_distinct
from cellwatch.schema import FEED_SCHEMA
from cellwatch.streaming.runner import batch_path, read_batches

NUMBERED_FEED = T.StructType([*FEED_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])


@dataclass
class RelaySink:
    """``foreachBatch`` writer of feed records and quarantined messages."""

    cells: DataFrame
    output: str

    @property
    def feed_dir(self) -> str:
        return f"{self.output}/feed"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.output}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.add(decoded, batch_id)
        finally:
            decoded.unpersist()

    def add(self, decoded: DataFrame, batch_id: int) -> None:
        """Write a batch whose messages are decoded."""
        self.fresh(located(decoded, self.cells), batch_id).write.mode("overwrite").parquet(batch_path(self.feed_dir, batch_id))
        unreadable(decoded).write.mode("overwrite").parquet(batch_path(self.quarantine_dir, batch_id))

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Those of a batch's feed records that are written."""
        return records


@dataclass
class DistinctRelaySink(RelaySink):
    """A :class:`RelaySink` that writes each record once, however often it was published.

    The feed written by earlier batches is the memory: it is read for the span of record
    ids in this batch only, a filter that Parquet's statistics answer for most files.
    """

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        low, high = records.agg(F.min("record_id"), F.max("record_id")).first()
        written = read_batches(records.sparkSession, self.feed_dir, NUMBERED_FEED)
        before = written.where(F.col("record_id").between(F.lit(low), F.lit(high)) & (F.col("batch_id") < F.lit(batch_id)))
        return records.dropDuplicates(["record_id"]).join(before.select("record_id"), "record_id", "left_anti").select(*FEED_COLUMNS)


@dataclass
class LatestSnapshotSink:
    """``foreachBatch`` writer of one newest-records snapshot per batch.

    Snapshot N is the newest distinct records of snapshot N-1 plus batch N.
    Because messages only replace older deliveries, the records left out of a
    snapshot can never return, so the snapshot equals the answer over every
    message read so far, however the stream is cut into batches.  Snapshot N is
    written to its own folder: the folder being read is never overwritten, and
    a replayed batch rewrites the same snapshot.
    """

    cells: DataFrame
    output: str
    n: int = 7

    def snapshot(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_batches(spark, batch_path(self.output, batch_id), FEED_SCHEMA)

    def newest(self, spark: SparkSession) -> DataFrame:
        """The last snapshot written, by this run or an earlier one."""
        last = read_batches(spark, self.output, NUMBERED_FEED).agg(F.max("batch_id")).first()[0]
        return spark.createDataFrame([], FEED_SCHEMA) if last is None else self.snapshot(spark, last)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = feed_records(batch, self.cells).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.add(records, batch_id)
        finally:
            records.unpersist()

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Write the snapshot after a batch of feed records, which are read more than once."""
        spark = records.sparkSession
        previous = self.snapshot(spark, batch_id - 1) if batch_id > 0 else spark.createDataFrame([], FEED_SCHEMA)
        pool = previous.select(*FEED_COLUMNS).unionByName(records)
        newest = latest_distinct(pool, "record_id", "msg_offset", self.n)
        newest.coalesce(1).write.mode("overwrite").parquet(batch_path(self.output, batch_id))
