"""Hourly activity of each cell, corrected as late records arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.activity import channel_sums
from cellwatch.functions.time import hour_start
from cellwatch.schema import CDR_FIELDS, CHANNELS
from cellwatch.streaming.runner import batch_path, read_batches

CELL_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("hour_ms", T.LongType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("sms", T.DoubleType(), True),
        T.StructField("calls", T.DoubleType(), True),
        T.StructField("internet", T.DoubleType(), True),
    ]
)


def cell_hours(records: DataFrame) -> DataFrame:
    """Activity per cell and UTC hour of a stream of typed records, equal ones counted once."""
    # -0.0 and 0.0 are equal but differ in their bytes, which a stream compares; adding 0.0 gives 0.0 for both
    plain = records.select(*[(F.col(c) + F.lit(0.0)).alias(c) if c in CHANNELS else F.col(c) for c in CDR_FIELDS])
    distinct = plain.dropDuplicates(list(CDR_FIELDS))
    sums = [F.sum(total).alias(name) for name, total in channel_sums().items()]
    return distinct.groupBy("square_id", hour_start("time_ms").alias("hour_ms")).agg(F.count(F.lit(1)).alias("records"), *sums)


@dataclass
class CellHourSink:
    """``foreachBatch`` writer of the hours that a batch changed, each with its new sums."""

    output: str

    @property
    def hours_dir(self) -> str:
        return f"{self.output}/hours"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.output}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(self.hours_dir, batch_id))

    def current(self, spark: SparkSession) -> DataFrame:
        """Every hour as its last correction left it."""
        numbered = T.StructType([*CELL_HOUR_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        written = read_batches(spark, self.hours_dir, numbered)
        sums = F.struct("records", "sms", "calls", "internet")
        return written.groupBy("square_id", "hour_ms").agg(F.max_by(sums, "batch_id").alias("last")).select("square_id", "hour_ms", "last.*")
