"""Detectors stored while a stream runs, chained streams that stop half-way, topic partitions."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from cellwatch.operators import feed
from cellwatch.plans import streams
from cellwatch.schema import CURRENT_SCHEMA, FEED_SCHEMA, PARTITIONED_TOPIC_SCHEMA, TOPIC_SCHEMA
from cellwatch.sources import tables
from cellwatch.sources.detectors import Detector, save_detector
from cellwatch.sources.topics import Topic
from cellwatch.streaming.runner import batch_path, read_batches

LINE = "5\t1930262400000\t39\t1\t2\t3\t4\t{}"  # a made-up record at hour 0


def at(hour: int) -> dt.datetime:
    return dt.datetime(2031, 3, 3, hour, tzinfo=dt.timezone.utc)


def wait_for(condition, seconds: int = 90) -> None:
    end = time.time() + seconds
    while not condition():
        assert time.time() < end, "the stream made no progress"
        time.sleep(0.5)


def test_a_detector_stored_while_the_stream_runs_takes_effect(spark, tmp_path):
    store, log, out = str(tmp_path / "store"), str(tmp_path / "log"), str(tmp_path / "out")

    def send(offset: int, hour: int) -> None:
        spark.createDataFrame([(offset, at(hour), LINE.format(offset))], TOPIC_SCHEMA).write.mode("append").parquet(log)

    def scored() -> dict:
        return {r["record_id"]: r["model_id"] for r in read_batches(spark, f"{out}/scored", CURRENT_SCHEMA).collect()}

    save_detector(spark, store, Detector(1, ((0, 10.0, 0.0),), 1.0, trained_at=at(2)))
    send(0, 1)
    send(1, 2)
    streams.run_current_detector_feed(spark, "", out, "1 second", store, Topic("realtime", path=log))
    try:
        wait_for(lambda: len(scored()) == 2)
        save_detector(spark, store, Detector(2, ((0, 12.0, 0.0),), 1.0, trained_at=at(4)))
        save_detector(spark, store, Detector(3, (), 1.0, trained_at=at(5)))  # no centres: never in force
        send(2, 3)
        send(3, 6)
        wait_for(lambda: len(scored()) == 4)
    finally:
        for query in spark.streams.active:
            query.stop()
    assert scored() == {0: None, 1: 1, 2: 1, 3: 2}
    row = read_batches(spark, f"{out}/scored", CURRENT_SCHEMA).where("record_id = 3").first()
    assert (row["error"], row["is_anomaly"], row["ingest_ts"]) == (1.0, False, row["ingest_ts"])


def test_chained_streams_stopped_half_way(spark, sf0001, tmp_path):
    """Stopped in mid-run and restarted, with one batch published twice: the same feed."""
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    tables.cdr_feed(spark, sf0001).repartition(3, "msg_offset").write.parquet(log)
    settings = {"output": out, "records": Topic("realtime", path=log), "max_files_per_trigger": 1}
    relay, newest = streams.run_live_feed(spark, sf0001, trigger="1 second", **settings)
    try:
        wait_for(lambda: read_batches(spark, relay.feed_dir, FEED_SCHEMA).count() > 0)
    finally:
        for query in spark.streams.active:
            query.stop()
    first = batch_path(f"{out}/scoring/messages", 0)
    spark.read.parquet(first).write.parquet(batch_path(f"{out}/scoring/messages", 99))  # published again
    relay, newest = streams.run_live_feed(spark, sf0001, **settings)
    got = read_batches(spark, relay.feed_dir, FEED_SCHEMA)
    direct = streams.live_feed_end_to_end(spark, sf0001)
    columns = direct.columns
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, direct.collect()))
    top = [r["record_id"] for r in direct.orderBy(F.desc("record_id")).limit(7).collect()]
    assert sorted(r["record_id"] for r in newest.newest(spark).collect()) == sorted(top)


def test_live_feed_decodes_a_batch_once(spark, sf0001, monkeypatch):
    """Feed, quarantine and newest records all come from one reading of the messages."""
    decoded, decode = [], feed.decode_records
    monkeypatch.setattr(feed, "decode_records", lambda df, *names: decoded.append(names) or decode(df, *names))
    assert streams.live_feed_end_to_end(spark, sf0001).count() > 0
    assert len(decoded) == 1


def test_equal_offsets_of_two_partitions_are_two_messages(spark, tmp_path):
    rows = [(i, at(1), f'{{"record_id": {10 * p + i}}}', p) for p in (0, 3) for i in range(3)]
    topic = Topic("result", path=str(tmp_path / "log"))
    spark.createDataFrame(rows, PARTITIONED_TOPIC_SCHEMA).write.parquet(topic.path)
    got = streams.merge_topic_partitions(spark, topic, str(tmp_path / "out")).collect()
    assert len(got) == len({r["record_id"] for r in got}) == 6
    for p in (0, 3):
        own = sorted((r["part_offset"], r["record_id"]) for r in got if r["topic_partition"] == p)
        assert [o for o, _ in own] == [0, 1, 2] and own == sorted(own, key=lambda r: r[1])
    spark.createDataFrame([(3, at(2), "late", 0), (3, at(2), "late", 3)], PARTITIONED_TOPIC_SCHEMA).write.mode("append").parquet(topic.path)
    again = streams.merge_topic_partitions(spark, topic, str(tmp_path / "out")).collect()
    assert len(again) == 8 and set(map(tuple, got)) < set(map(tuple, again))

    cells = spark.createDataFrame([(1, 0.0, 0.0)], "square_id int, lat double, lon double")
    cells.write.parquet(str(tmp_path / "data/grid_cells.parquet"))
    newest = streams.stream_latest(spark, str(tmp_path / "data"), n=10, output=str(tmp_path / "latest"), topic=topic).collect()
    assert sorted(r["record_id"] for r in newest) == [0, 1, 2, 30, 31, 32]


def test_latest_start_of_each_partition(spark, tmp_path):
    topic, out = Topic("result", path=str(tmp_path / "log")), str(tmp_path / "out")
    spark.createDataFrame([(i, at(1), "old", p) for p, n in ((0, 9), (1, 2)) for i in range(n)], PARTITIONED_TOPIC_SCHEMA).write.parquet(topic.path)
    assert streams.consume_results_topic(spark, "", "latest", out, topic).count() == 0
    new = [(9, at(2), "a", 0), (2, at(2), "b", 1), (0, at(2), "c", 2)]  # the last in a partition that is new
    spark.createDataFrame(new, PARTITIONED_TOPIC_SCHEMA).write.mode("append").parquet(topic.path)
    assert sorted(r["value"] for r in streams.consume_results_topic(spark, "", "latest", out, topic).collect()) == ["a", "b", "c"]
