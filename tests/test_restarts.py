"""Streams that stop and start again, and detectors from training to scoring."""

from __future__ import annotations

import datetime as dt

import pytest

from cellwatch import session
from cellwatch.plans import streams
from cellwatch.schema import TOPIC_SCHEMA
from cellwatch.sources.topics import Topic, kafka_reader_options

NOW = dt.datetime(2031, 3, 3)


def add_messages(spark, path, offsets):
    spark.createDataFrame([(i, NOW, f"m{i}") for i in offsets], TOPIC_SCHEMA).write.mode("append").parquet(path)


def test_latest_start_is_fixed_once(spark, tmp_path):
    topic, out = Topic("result", path=str(tmp_path / "topic")), str(tmp_path / "out")
    add_messages(spark, topic.path, range(5))
    assert streams.consume_results_topic(spark, "", "latest", out, topic).count() == 0
    add_messages(spark, topic.path, range(5, 9))
    got = streams.consume_results_topic(spark, "", "latest", out, topic)
    assert sorted(r["msg_offset"] for r in got.collect()) == [5, 6, 7, 8]


def test_idle_restart_keeps_the_newest_records(spark, sf0001, tmp_path):
    first = streams.stream_latest(spark, sf0001, output=str(tmp_path)).collect()
    assert len(first) == 7
    assert streams.stream_latest(spark, sf0001, output=str(tmp_path)).collect() == first


def test_lost_topic_messages_are_an_error():
    assert kafka_reader_options(Topic("t", servers="host:9092"))["failOnDataLoss"] == "true"


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
