"""Streams equal their batch results, in any batch split and across restarts."""

from __future__ import annotations

import os

from cellwatch.operators.feed import feed_records
from cellwatch.operators.latest import latest_distinct
from cellwatch.session import run_folder
from cellwatch.sources.detectors import Detector
from cellwatch.sources.topics import Topic, read_topic
from cellwatch.streaming.feed import LatestSnapshotSink
from cellwatch.streaming.runner import finish, read_batches, with_trigger
from cellwatch.streaming.score_feed import ConsoleSink, ScoreFeedSink, score_lines
from cellwatch.schema import FEED_SCHEMA, SCORED_SCHEMA


def _split_topic(spark, table, folder, files):
    (
        spark.read.parquet(table)
        .repartitionByRange(files, "msg_offset")
        .sortWithinPartitions("msg_offset")
        .write.parquet(folder)
    )


def _run(stream, sink, checkpoint):
    return finish(with_trigger(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), "available").start())


def test_score_stream_equals_batch_and_restart(spark, sf0001):
    base = run_folder(spark, "test-stream")
    topic_dir = f"{base}/topic"
    _split_topic(spark, os.path.join(sf0001, "cdr_feed.parquet"), topic_dir, 5)
    detector = Detector(model_id=1, centres=((0, 20.0, 6.0), (1, 20.0, 18.0), (2, 100.0, 12.0)), threshold=5000.0)
    sink = ScoreFeedSink(detector, f"{base}/out")
    stream = read_topic(spark, Topic("realtime", path=topic_dir), "earliest", max_files_per_trigger=2)
    q = _run(stream, sink, f"{base}/out/checkpoint")
    assert q.lastProgress["batchId"] >= 2
    # a restart from the same checkpoint finds nothing new and writes nothing twice
    _run(read_topic(spark, Topic("realtime", path=topic_dir), "earliest", 2), sink, f"{base}/out/checkpoint")
    got = read_batches(spark, sink.scored_dir, SCORED_SCHEMA)
    scored, _ = score_lines(spark.read.parquet(topic_dir), detector)
    assert got.count() == scored.count()
    assert got.exceptAll(scored.select(*got.columns)).count() == 0


def test_latest_snapshot_independent_of_batches(spark, sf0001):
    base = run_folder(spark, "test-latest")
    topic_dir = f"{base}/topic"
    table = os.path.join(sf0001, "result_messages.parquet")
    _split_topic(spark, table, topic_dir, 6)
    cells = spark.read.parquet(os.path.join(sf0001, "grid_cells.parquet"))
    sink = LatestSnapshotSink(cells, f"{base}/snapshots", 7)
    q = _run(read_topic(spark, Topic("result", path=topic_dir), "earliest", 1), sink, f"{base}/checkpoint")
    last = q.lastProgress["batchId"]
    assert last >= 4
    got = sorted(r["msg_offset"] for r in sink.snapshot(spark, last).collect())
    want = latest_distinct(feed_records(spark.read.parquet(table), cells), "record_id", "msg_offset", 7)
    assert got == sorted(r["msg_offset"] for r in want.collect())
    assert read_batches(spark, f"{base}/snapshots/batch_id={last}", FEED_SCHEMA).count() == 7


def test_console_gets_only_the_first_records(spark, capsys):
    line = "1\\t{}\\t39\\t1.0\\t\\t\\t\\t2.0"
    lines = spark.range(1000, 0, -1, 4).selectExpr("id AS msg_offset", f"format_string('{line.replace('{}', '%d')}', id * 600000) AS value")
    sink = ConsoleSink(Detector(model_id=1, centres=((0, 3.0, 6.0),), threshold=1.0), 2)
    sink(lines.unionByName(lines.selectExpr("msg_offset + 1000 AS msg_offset", "'odd' AS value")), 4)
    printed = [line.split("|")[1].strip() for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert printed == ["record_id", "1", "2"]
    assert sink.messages == {4: 2000}
