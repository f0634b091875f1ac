"""Topics: the record topic ``realtime`` and the result topic ``result``.

A topic is read either from Kafka or from a file-backed log: Parquet files of
``(msg_offset, ingest_ts, value)`` rows, which is also how a topic is archived.
Both give a streaming DataFrame of ``msg_offset`` and ``value`` (UTF-8 text);
message keys are dropped.

Offsets count within a partition of the topic, so those of several partitions repeat.
``msg_offset`` is therefore the partition and its offset in one number, unique in the
topic and the same for ever; in partition 0, and in a log without the column
``topic_partition``, it is the plain offset.  Consumed offsets are recorded in the streaming
query's checkpoint, so a restarted query resumes after the last one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.schema import PARTITIONED_TOPIC_SCHEMA

RECORD_TOPIC = "realtime"
RESULT_TOPIC = "result"


OFFSET_BITS = 48  # 281 trillion messages in each of 32,768 partitions


def message_position(partition: Column, offset: Column) -> Column:
    """One number for a message of any partition, growing with the offset within each."""
    return F.shiftleft(F.coalesce(partition, F.lit(0)).cast("bigint"), OFFSET_BITS).bitwiseOR(offset.cast("bigint"))


@dataclass(frozen=True)
class Topic:
    """A topic on Kafka (``servers`` set) or in a file-backed log (``path``)."""

    name: str
    servers: str | None = None
    path: str | None = None


def kafka_reader_options(topic: Topic, starting: str | dict = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for ``topic`` (every partition)."""
    start = starting if isinstance(starting, str) else json.dumps({topic.name: starting})
    return {
        "kafka.bootstrap.servers": topic.servers or "",
        "subscribe": topic.name,
        "startingOffsets": start,
        "failOnDataLoss": "true",  # messages that expired unread are an error, not a gap
    }


def kafka_writer_options(topic: Topic) -> dict[str, str]:
    """Options of Spark's Kafka sink for ``topic``."""
    return {"kafka.bootstrap.servers": topic.servers or "", "topic": topic.name}


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def newest_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """For each partition of a file-backed topic, one past its largest offset."""
    log = spark.read.schema(PARTITIONED_TOPIC_SCHEMA).parquet(topic.path)
    tops = log.groupBy(F.coalesce("topic_partition", F.lit(0)).alias("p")).agg(F.max("msg_offset").alias("top"))
    return {r["p"]: r["top"] + 1 for r in tops.collect()}


def fixed_start(spark: SparkSession, topic: Topic, start: str | int, folder: str) -> str | int | dict[int, int]:
    """The offsets that ``start`` meant when the query in ``folder`` first ran.

    "latest" is worked out once and kept beside the checkpoint, so messages that
    arrive while the query is stopped are delivered after its restart.  Kafka's
    source keeps its own starting offsets in the checkpoint.
    """
    if start != "latest" or topic.servers:
        return start
    kept, schema = f"{folder}/start-offsets", "topic_partition int, msg_offset bigint"
    spark.createDataFrame(list(newest_offsets(spark, topic).items()), schema).write.mode("ignore").parquet(kept)
    return {r["topic_partition"]: r["msg_offset"] for r in spark.read.schema(schema).parquet(kept).collect()}


def read_topic(
    spark: SparkSession,
    topic: Topic,
    start: str | int | dict[int, int] = "earliest",
    max_files_per_trigger: int | None = None,
    columns: tuple[str, ...] = ("msg_offset", "value"),
) -> DataFrame:
    """Stream ``columns`` of ``topic`` starting at ``start``.

    ``start`` is ``"earliest"``, ``"latest"`` (only messages that arrive after
    the query starts), an offset (messages with a smaller one are skipped) or one
    offset for each partition.  ``columns`` may also name ``ingest_ts`` (arrival),
    ``topic_partition`` and ``part_offset`` (the offset within the partition).
    """
    if topic.servers:
        starting = start if isinstance(start, str) else "earliest"
        raw = spark.readStream.format("kafka").options(**kafka_reader_options(topic, starting)).load()
        log = raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("part_offset"), F.col("timestamp").alias("ingest_ts"), F.col("value").cast("string").alias("value"))
    else:
        # a replayed batch of the writing job replaces its files while they are read here
        reader = spark.readStream.schema(PARTITIONED_TOPIC_SCHEMA).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        log = reader.parquet(stream_glob(spark, topic.path)).withColumnRenamed("msg_offset", "part_offset")
        log = log.withColumn("topic_partition", F.coalesce("topic_partition", F.lit(0)))
        if start == "latest":
            start = newest_offsets(spark, topic)
    if isinstance(start, int):
        log = log.where(F.col("part_offset") >= F.lit(start))
    elif isinstance(start, dict):
        for partition, offset in start.items():
            log = log.where((F.col("topic_partition") != F.lit(partition)) | (F.col("part_offset") >= F.lit(offset)))
    return log.withColumn("msg_offset", message_position(F.col("topic_partition"), F.col("part_offset"))).select(*columns)
