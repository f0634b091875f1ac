"""Starting, finishing and reading back streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Live micro-batch interval.
LIVE_TRIGGER = "5 seconds"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``"available"`` processes what is there and stops; else a processing-time interval."""
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not in the executors' heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the ``available`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(batch_id)}"


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything written per batch under ``folder`` (empty when nothing was)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*names)
