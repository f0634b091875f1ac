"""Topic options and file-backed topic offsets."""

from __future__ import annotations

import json

from cellwatch.plans import streams
from cellwatch.sources.topics import Topic, kafka_reader_options, kafka_writer_options


def test_kafka_options():
    t = Topic("realtime", servers="broker-1:9092,broker-2:9092")
    opts = kafka_reader_options(t, "earliest")
    assert opts["subscribe"] == "realtime" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    per_partition = kafka_reader_options(t, {"0": 5, "1": 7})
    assert json.loads(per_partition["startingOffsets"]) == {"realtime": {"0": 5, "1": 7}}
    assert kafka_writer_options(Topic("result", servers="b:9092")) == {"kafka.bootstrap.servers": "b:9092", "topic": "result"}


def test_result_topic_start_offsets(spark, sf0001):
    everything = streams.consume_results_topic(spark, sf0001, "earliest").collect()
    offsets = sorted(r["msg_offset"] for r in everything)
    middle = offsets[len(offsets) // 2]
    later = streams.consume_results_topic(spark, sf0001, middle).collect()
    assert sorted(r["msg_offset"] for r in later) == [o for o in offsets if o >= middle]
    assert streams.consume_results_topic(spark, sf0001, "latest").count() == 0
