"""Streaming jobs over the stored topics.

Each job reads a topic table as a file-backed topic stream, runs until every
available message is processed (``trigger="available"``; pass an interval such
as ``"5 seconds"`` to run live), and returns the final result read back from
its output.  Outputs and checkpoints go to a fresh folder under the shared
folder unless ``output`` names one; reusing an ``output`` resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.activity import total_activity
from cellwatch.functions.time import utc_hour
from cellwatch.operators.feed import decode_messages, located
from cellwatch.operators.location import unique_locations
from cellwatch.plans.intake import LINE_CHECKS
from cellwatch.plans.oracle_sql import nearest_centre_sql
from cellwatch.plans.training import DEFAULT_SEED, TRAINING_FILE, day_features, store_day_detector
from cellwatch.schema import CURRENT_SCHEMA, FEED_SCHEMA, SCORED_FIELDS, SCORED_SCHEMA
from cellwatch.session import run_folder
from cellwatch.sources import tables
from cellwatch.sources.detectors import DetectorCatalog
from cellwatch.sources.topics import RECORD_TOPIC, RESULT_TOPIC, Topic, fixed_start, read_topic
from cellwatch.streaming.cell_hours import CellHourSink, cell_hours
from cellwatch.streaming.feed import DistinctRelaySink, LatestSnapshotSink, RelaySink
from cellwatch.streaming.runner import finish, read_batches, state_on_disk, with_trigger
from cellwatch.streaming.score_feed import ConsoleSink, CurrentDetectorSink, ScoreFeedSink, feature_lines

MESSAGE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
TRAINED_SCHEMA = T.StructType([T.StructField("model_id", T.LongType(), True)])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def record_topic(data_dir: str) -> Topic:
    return Topic(RECORD_TOPIC, path=tables.table_path(data_dir, "cdr_feed"))


def result_topic(data_dir: str) -> Topic:
    return Topic(RESULT_TOPIC, path=tables.table_path(data_dir, "result_messages"))


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return output or run_folder(spark, job)


# --- the record topic --------------------------------------------------------


STREAM_SCORED_SQL = f"""WITH {LINE_CHECKS},
feat AS (
  SELECT *, (((sms_in + sms_out) + call_in) + call_out) + internet AS total,
         CAST((((time_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
  FROM accepted
),
{nearest_centre_sql('feat', 'msg_offset')}
SELECT msg_offset AS record_id, square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet,
       cluster, error, is_anomaly
FROM scored"""

QUARANTINED_LINES_SQL = f"""WITH {LINE_CHECKS}
SELECT msg_offset, value, reason FROM checked WHERE reason IS NOT NULL"""

RECORD_TOPIC_SQL = "SELECT msg_offset, value FROM cdr_feed"

RESULT_TOPIC_SQL = "SELECT msg_offset, value FROM result_messages"


def run_score_feed(
    spark: SparkSession,
    data_dir: str,
    model_id: int | None = None,
    output: str | None = None,
    trigger: str = "available",
    results: Topic | None = None,
    store: str | None = None,
    records: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> ScoreFeedSink:
    """Score the record topic with a detector loaded once, before the stream starts.

    With ``trigger="available"`` the call returns when the available input is
    processed.  With an interval the query keeps running and is found in
    ``spark.streams.active``; the returned sink names its output folders.  The
    detector comes from ``store`` if given, and messages from the topic
    ``records`` and to the topic ``results``.
    """
    detector = DetectorCatalog.open(spark, data_dir, store).fetch(model_id)
    out = _output(spark, output, "score-feed")
    sink = ScoreFeedSink(detector, out, results)
    lines = read_topic(spark, records or record_topic(data_dir), "earliest", max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    query = with_trigger(writer, trigger).start()
    if trigger == "available":
        finish(query)
    return sink


def stream_score_feed(
    spark: SparkSession, data_dir: str, model_id: int | None = None, output: str | None = None
) -> DataFrame:
    """Every accepted record of the record topic, scored (record_id = offset)."""
    sink = run_score_feed(spark, data_dir, model_id, output)
    return read_batches(spark, sink.scored_dir, SCORED_SCHEMA).select(*SCORED_FIELDS)


def publish_results_topic(
    spark: SparkSession, data_dir: str, model_id: int | None = None, output: str | None = None
) -> DataFrame:
    """The JSON messages published for every scored record (file copy of the topic)."""
    sink = run_score_feed(spark, data_dir, model_id, output)
    return read_batches(spark, sink.messages_dir, MESSAGE_SCHEMA)


def stream_quarantine(
    spark: SparkSession, data_dir: str, model_id: int | None = None, output: str | None = None
) -> DataFrame:
    """Raw messages the scoring stream set aside, with offset, text and reason."""
    sink = run_score_feed(spark, data_dir, model_id, output)
    return read_batches(spark, sink.quarantine_dir, QUARANTINE_SCHEMA)


CURRENT_DETECTOR_SQL = f"""WITH {LINE_CHECKS},
feat AS (
  SELECT a.*, f.ingest_ts, (((sms_in + sms_out) + call_in) + call_out) + internet AS total,
         CAST((((time_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
  FROM accepted a JOIN cdr_feed f USING (msg_offset)
),
cen AS (SELECT DISTINCT model_id, cluster, total AS c_total, hour AS c_hour FROM model_centres),
times AS (
  SELECT DISTINCT f.ingest_ts, (SELECT max(struct_pack(t := m.trained_at, id := m.model_id)) FROM detector_models m
                                WHERE m.trained_at <= f.ingest_ts AND m.model_id IN (SELECT model_id FROM cen)).id AS model_id
  FROM feat f
),
nearest AS (
  SELECT f.msg_offset, min(struct_pack(error := (f.total - c_total) * (f.total - c_total) + (f.hour - c_hour) * (f.hour - c_hour),
                                       cluster := c.cluster)) AS n
  FROM feat f JOIN times t USING (ingest_ts) JOIN cen c ON c.model_id = t.model_id GROUP BY f.msg_offset
)
SELECT f.msg_offset AS record_id, f.ingest_ts AT TIME ZONE 'UTC' AS ingest_ts, f.square_id, f.time_ms, f.country, f.total, f.hour, t.model_id,
       n.n.cluster, n.n.error, n.n.error > m.threshold AS is_anomaly
FROM feat f JOIN times t USING (ingest_ts) LEFT JOIN nearest n USING (msg_offset) LEFT JOIN detector_models m ON m.model_id = t.model_id"""


def run_current_detector_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = "available",
    store: str | None = None,
    records: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> CurrentDetectorSink:
    """Score the record topic, each message by the detector that was newest when it arrived.

    Detectors come from ``store``, or without one from the stored tables, and are looked
    up again for every micro-batch: one that is stored meanwhile needs no restart."""
    out = _output(spark, output, "current-detector")
    sink = CurrentDetectorSink(lambda: DetectorCatalog.open(spark, data_dir, store), out)
    topic = records or record_topic(data_dir)
    lines = read_topic(spark, topic, "earliest", max_files_per_trigger, ("msg_offset", "ingest_ts", "value"))
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    query = with_trigger(writer, trigger).start()
    if trigger == "available":
        finish(query)
    return sink


def score_feed_current_detector(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every accepted record with the verdict of the detector in force at its arrival."""
    sink = run_current_detector_feed(spark, data_dir, output)
    return read_batches(spark, sink.scored_dir, CURRENT_SCHEMA)


def train_and_score_feed(
    spark: SparkSession,
    data_dir: str,
    training_file: str = TRAINING_FILE,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    records: Topic | None = None,
) -> DataFrame:
    """Train a distance detector on one day, add it to ``store``, and score the record topic with it.

    Each record comes with the position of its nearest centre and the detector's threshold.
    A restart with the same ``output`` goes on with the detector that its first run trained."""
    out = _output(spark, output, "train-and-score")
    store = store or f"{out}/detectors"
    chosen = read_batches(spark, f"{out}/trained", TRAINED_SCHEMA).first()
    if chosen is None:
        points = day_features(spark, data_dir, training_file)
        model_id, _ = store_day_detector(spark, points, store, training_file, seed)
        spark.createDataFrame([(model_id,)], TRAINED_SCHEMA).write.parquet(f"{out}/trained")
    else:
        model_id = chosen["model_id"]
    sink = run_score_feed(spark, data_dir, model_id, out, store=store, records=records, max_files_per_trigger=max_files_per_trigger)
    centres = DetectorCatalog.from_store(spark, store).centre_table(model_id)
    centres = centres.select("cluster", F.col("total").alias("centre_total"), F.col("hour").cast("double").alias("centre_hour"), "threshold")
    scored = read_batches(spark, sink.scored_dir, SCORED_SCHEMA).withColumns({"total": total_activity(fill=False), "hour": utc_hour("time_ms")})
    columns = (*SCORED_FIELDS[:-3], "total", "hour", "cluster", "centre_total", "centre_hour", "error", "threshold", "is_anomaly")
    return scored.join(F.broadcast(centres), "cluster", "left").select(*columns)  # a detector has at most k centres


LIVE_ACTIVITY_SQL = f"""WITH {LINE_CHECKS},
records AS (SELECT DISTINCT square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet FROM accepted)
SELECT square_id, CAST(floor(time_ms / 3600000) AS BIGINT) * 3600000 AS hour_ms, count(*) AS records,
       sum(sms_in + sms_out) AS sms, sum(call_in + call_out) AS calls, sum(internet) AS internet
FROM records GROUP BY 1, 2"""


def run_live_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = "available",
    records: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> CellHourSink:
    """Keep the hourly activity of each cell up to date from the record topic.

    A record may come again, or for the first time, after any delay, so the query's state holds a
    row for each record ever seen; it lives in RocksDB, on disk, with its log in the checkpoint.
    Lines that don't fit are set aside by a second query."""
    out = _output(spark, output, "live-activity")
    sink = CellHourSink(out)
    topic = records or record_topic(data_dir)
    accepted, _ = feature_lines(read_topic(spark, topic, "earliest", max_files_per_trigger))
    _, rejected = feature_lines(read_topic(spark, topic, "earliest", max_files_per_trigger))
    hours = cell_hours(accepted).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    aside = rejected.writeStream.format("parquet").option("path", sink.quarantine_dir).option("checkpointLocation", f"{out}/quarantine-checkpoint")
    with state_on_disk(spark):
        queries = [with_trigger(hours, trigger).start(), with_trigger(aside, trigger).start()]
    if trigger == "available":
        for query in queries:
            finish(query)
    return sink


def live_activity_by_cell(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Records, SMS, calls and internet traffic of each cell and UTC hour, each record once."""
    return run_live_activity(spark, data_dir, output).current(spark)


def merge_topic_partitions(spark: SparkSession, topic: Topic, output: str | None = None) -> DataFrame:
    """All partitions of a topic as one table whose ``record_id`` no two messages share,
    though offsets repeat between partitions."""
    out = _output(spark, output, "merged-topic")
    stream = read_topic(spark, topic, "earliest", columns=("topic_partition", "part_offset", "msg_offset", "value"))
    writer = stream.withColumnRenamed("msg_offset", "record_id").writeStream.format("parquet")
    finish(with_trigger(writer.option("path", f"{out}/messages").option("checkpointLocation", f"{out}/checkpoint"), "available").start())
    return spark.read.schema("topic_partition int, part_offset bigint, record_id bigint, value string").parquet(f"{out}/messages")


def sink_console(
    spark: SparkSession, data_dir: str, model_id: int | None = None, rows: int = 10, output: str | None = None
) -> DataFrame:
    """Print the first rows of every scored micro-batch; return rows per batch."""
    detector = DetectorCatalog.from_tables(spark, data_dir).fetch(model_id)
    out = _output(spark, output, "console")
    sink = ConsoleSink(detector, int(rows))
    writer = read_topic(spark, record_topic(data_dir), "earliest").writeStream.foreachBatch(sink)
    finish(with_trigger(writer.option("checkpointLocation", f"{out}/checkpoint"), "available").start())
    return spark.createDataFrame(sorted(sink.messages.items()), "batch_id bigint, input_rows bigint")


def consume_cdr_topic(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every message of the record topic from the earliest offset: offset and text."""
    out = _output(spark, output, "consume-records")
    stream = read_topic(spark, record_topic(data_dir), "earliest")
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/messages")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    finish(with_trigger(writer, "available").start())
    return spark.read.parquet(f"{out}/messages").select("msg_offset", "value")


# --- the result topic --------------------------------------------------------


def consume_results_topic(
    spark: SparkSession, data_dir: str, start_offset: int | str = "earliest", output: str | None = None, topic: Topic | None = None
) -> DataFrame:
    """Result messages from ``start_offset`` ("earliest", "latest" or an offset)."""
    out = _output(spark, output, "consume-results")
    topic = topic or result_topic(data_dir)
    stream = read_topic(spark, topic, fixed_start(spark, topic, start_offset, out))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/messages")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    finish(with_trigger(writer, "available").start())
    schema = "msg_offset bigint, value string"
    return spark.read.schema(schema).parquet(f"{out}/messages")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_locations(tables.grid_cells(spark, data_dir)).persist()


def relay_result_feed(
    spark: SparkSession,
    data_dir: str,
    start_offset: int | str = "earliest",
    output: str | None = None,
    trigger: str = "available",
    topic: Topic | None = None,
) -> DataFrame:
    """Feed records of the result topic; undecodable messages are quarantined."""
    out = _output(spark, output, "relay")
    cells = _cells(spark, data_dir)
    sink = RelaySink(cells, out)
    topic = topic or result_topic(data_dir)
    stream = read_topic(spark, topic, fixed_start(spark, topic, start_offset, out))
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    query = with_trigger(writer, trigger).start()
    if trigger == "available":
        finish(query)
        cells.unpersist()
    return read_batches(spark, sink.feed_dir, FEED_SCHEMA)


def stream_latest(
    spark: SparkSession,
    data_dir: str,
    n: int = 7,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: str = "available",
    topic: Topic | None = None,
) -> DataFrame:
    """The newest-records table of the result topic.

    With an interval as ``trigger`` the query keeps the table up to date, and
    the result is its state when called; call again with the same ``output``
    and ``trigger="available"``, or read the newest snapshot, for later states.
    """
    out = _output(spark, output, "latest")
    cells = _cells(spark, data_dir)
    sink = LatestSnapshotSink(cells, f"{out}/snapshots", int(n))
    stream = read_topic(spark, topic or result_topic(data_dir), "earliest", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    query = with_trigger(writer, trigger).start()
    if trigger == "available":
        finish(query)
        cells.unpersist()
    return sink.newest(spark).orderBy(F.col("msg_offset").desc())


# --- the whole live path -----------------------------------------------------

FEED_FROM_RECORDS_SQL = f"""{STREAM_SCORED_SQL.rsplit("SELECT msg_offset AS record_id", 1)[0].rstrip()}
SELECT s.msg_offset AS record_id, s.square_id, strftime(make_timestamp(s.time_ms * 1000), '%H:%M') AS clock,
       s.sms_in + s.sms_out AS sms, s.call_in + s.call_out AS calls, s.internet, c.lat, c.lon,
       COALESCE(s.is_anomaly, FALSE) AS is_anomaly
FROM scored s
LEFT JOIN (SELECT square_id, min(lat) AS lat, min(lon) AS lon FROM grid_cells GROUP BY square_id) c ON s.square_id = c.square_id"""


def run_live_feed(
    spark: SparkSession,
    data_dir: str,
    model_id: int | None = None,
    output: str | None = None,
    trigger: str = "available",
    records: Topic | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 7,
) -> tuple[DistinctRelaySink, LatestSnapshotSink]:
    """Two chained streams: one scores the record topic and publishes to the result topic,
    the other turns the published messages into feed records and a table of the newest ``n``.

    The result topic is the first stream's log of messages.  Each stream has its own
    checkpoint; a batch that the first repeats after a failure is published twice and
    dropped by the second.  With an interval as ``trigger`` both keep running."""
    out = _output(spark, output, "live-feed")
    scoring = run_score_feed(spark, data_dir, model_id, f"{out}/scoring", trigger, records=records, max_files_per_trigger=max_files_per_trigger)
    cells = _cells(spark, data_dir)
    relay, newest = DistinctRelaySink(cells, f"{out}/relay"), LatestSnapshotSink(cells, f"{out}/newest", n)

    def show(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            relay.add(decoded, batch_id)
            newest.add(located(decoded, cells), batch_id)
        finally:
            decoded.unpersist()

    published = Topic(RESULT_TOPIC, path=f"{scoring.messages_dir}/batch_id=*")
    stream = read_topic(spark, published, "earliest", max_files_per_trigger)
    query = with_trigger(stream.writeStream.foreachBatch(show).option("checkpointLocation", f"{out}/relay/checkpoint"), trigger).start()
    if trigger == "available":
        finish(query)
        cells.unpersist()
    return relay, newest


def live_feed_end_to_end(spark: SparkSession, data_dir: str, model_id: int | None = None, output: str | None = None) -> DataFrame:
    """Map-and-table records of every accepted message, by way of the result topic."""
    relay, _ = run_live_feed(spark, data_dir, model_id, output)
    return read_batches(spark, relay.feed_dir, FEED_SCHEMA).drop("msg_offset")
