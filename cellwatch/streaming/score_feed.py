"""Scoring the live record topic.

Every micro-batch is classified once: accepted lines are scored with a
detector loaded before the stream starts and published as JSON (one message per
record, no key); rejected lines go to a quarantine table with their offset,
text and reason.  Each output is written to its own folder per batch id and
overwritten when a batch is replayed, so files are exactly-once; the Kafka copy
of the results is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.lines import classify_lines, rows_where
from cellwatch.functions.messages import encode_scored
from cellwatch.functions.activity import total_activity
from cellwatch.functions.time import utc_hour
from cellwatch.operators.scoring import score, score_by_choice
from cellwatch.schema import CURRENT_SCHEMA, SCORED_FIELDS
from cellwatch.sources.detectors import Detector, DetectorCatalog
from cellwatch.sources.topics import Topic, kafka_writer_options
from cellwatch.streaming.runner import batch_path

QUARANTINE_COLUMNS = ("msg_offset", "value", "reason")


def feature_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with features, rejected lines) of rows with msg_offset and value.

    Works on batch and streaming DataFrames alike; other columns stay with the records.
    """
    classified = classify_lines(lines)
    accepted = rows_where(classified, F.col("reason").isNull()).drop("reason", "value")
    features = accepted.withColumn("total", total_activity(fill=False)).withColumn("hour", utc_hour("time_ms"))
    return features, rows_where(classified, F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def score_lines(lines: DataFrame, detector: Detector) -> tuple[DataFrame, DataFrame]:
    """(scored records, rejected lines) of ``(msg_offset, value)`` rows."""
    features, rejected = feature_lines(lines.select("msg_offset", "value"))
    return score(features, detector).select(F.col("msg_offset").alias("record_id"), *SCORED_FIELDS[1:]), rejected


@dataclass
class ScoreFeedSink:
    """``foreachBatch`` writer of scored records, JSON messages and rejects."""

    detector: Detector
    output: str
    results_topic: Topic | None = None

    @property
    def scored_dir(self) -> str:
        return f"{self.output}/scored"

    @property
    def messages_dir(self) -> str:
        return f"{self.output}/messages"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.output}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("msg_offset", "value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored, rejected = score_lines(lines, self.detector)
            scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
            scored.write.mode("overwrite").parquet(batch_path(self.scored_dir, batch_id))
            # with offsets and arrival the files are a topic log that other streams can read
            log = scored.select(F.col("record_id").alias("msg_offset"), F.current_timestamp().alias("ingest_ts"), encode_scored(SCORED_FIELDS).alias("value"))
            log.write.mode("overwrite").parquet(batch_path(self.messages_dir, batch_id))
            messages = log.select("value")
            if self.results_topic is not None and self.results_topic.servers:
                messages.write.format("kafka").options(**kafka_writer_options(self.results_topic)).save()
            rejected.write.mode("overwrite").parquet(batch_path(self.quarantine_dir, batch_id))
            scored.unpersist()
        finally:
            lines.unpersist()


@dataclass
class ConsoleSink:
    """``foreachBatch`` printer of the first ``rows`` scored records of each batch, by record id.

    All records are scored where they lie; only the printed ones come to the driver.
    ``messages`` says how many messages each batch held, rejected ones included.
    """

    detector: Detector
    rows: int = 10
    messages: dict[int, int] = field(default_factory=dict)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored, _ = score_lines(batch, self.detector)
        print(f"Batch: {batch_id}")
        scored.orderBy("record_id").limit(self.rows).show(self.rows, truncate=False)
        self.messages[batch_id] = batch.count()


@dataclass
class CurrentDetectorSink:
    """``foreachBatch`` writer of records scored by the detector in force at their arrival.

    ``catalog`` opens the detector store anew for every batch, so a detector stored while
    the stream runs takes effect with the next one.
    """

    catalog: Callable[[], DetectorCatalog]
    output: str

    @property
    def scored_dir(self) -> str:
        return f"{self.output}/scored"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.output}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("msg_offset", "ingest_ts", "value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrival = F.unix_micros("ingest_ts")
            first, last = lines.agg(F.min(arrival), F.max(arrival)).first()
            catalog = self.catalog()
            in_force = catalog.in_force(first, last)
            current = F.lit(None).cast("bigint")
            for trained_at, model_id in reversed(in_force):
                current = F.when(arrival >= F.lit(trained_at), F.lit(model_id)).otherwise(current)
            features, rejected = feature_lines(lines)
            detectors = catalog.only([model_id for _, model_id in in_force]).fetch_all() if in_force else []
            scored = score_by_choice(features.withColumn("model_id", current), detectors).withColumnRenamed("msg_offset", "record_id")
            scored.select(*CURRENT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(batch_path(self.scored_dir, batch_id))
            rejected.write.mode("overwrite").parquet(batch_path(self.quarantine_dir, batch_id))
        finally:
            lines.unpersist()
