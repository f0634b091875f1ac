"""Decoding result messages and building feed records, odd messages included."""

from __future__ import annotations

import json
import math

from cellwatch.functions.messages import encode_scored
from cellwatch.operators.feed import decoded_records, feed_records, quarantined

# Made-up result messages for the test.
MESSAGES = [
    (1, '{"record_id": 1, "square_id": 625.0, "time_ms": 1930262400000, "country": 39, "sms_in": 0.5, '
        '"sms_out": 0.25, "call_in": 1, "call_out": 2, "internet": 8, "cluster": 3, "error": NaN, "is_anomaly": true}'),
    (2, '{"Record_id": 2, "square_id": 7, "is_anomaly": "true", "error": 1.5}'),
    (3, '{"record_id": 3, "square_id": 625.5, "is_anomaly": null, "internet": null}'),
    (4, '{"record_id": 4, "square_id": 6'),
    (5, '[1, 2]'),
    (6, ''),
    (7, '{}'),
    (8, '{"record_id": 8.0, "time_ms": 1.9302624E12, "sms_in": 1e-3, "extra": {"a": [1]}}'),
]


def test_decode(spark):
    df = spark.createDataFrame(MESSAGES, "msg_offset bigint, value string")
    rows = {r["msg_offset"]: r for r in decoded_records(df).collect()}
    assert set(rows) == {1, 2, 3, 7, 8}
    assert rows[1]["square_id"] == 625 and math.isnan(rows[1]["error"]) and rows[1]["is_anomaly"] is True
    assert rows[2]["record_id"] is None and rows[2]["square_id"] == 7 and rows[2]["is_anomaly"] is None
    assert rows[3]["square_id"] is None and rows[3]["internet"] is None
    assert rows[8]["record_id"] == 8 and rows[8]["time_ms"] == 1930262400000 and rows[8]["sms_in"] == 0.001
    bad = sorted(r["msg_offset"] for r in quarantined(df).collect())
    assert bad == [4, 5, 6]


def test_feed_records(spark):
    df = spark.createDataFrame(MESSAGES, "msg_offset bigint, value string")
    cells = spark.createDataFrame([(625, 45.0, 9.0), (625, 45.0, 9.0), (7, 46.0, 10.0)], "square_id int, lat double, lon double")
    rows = {r["msg_offset"]: r for r in feed_records(df, cells).collect()}
    assert len(rows) == 5
    r = rows[1]
    assert (r["clock"], r["sms"], r["calls"], r["internet"], r["lat"], r["lon"]) == ("00:00", 0.75, 3.0, 8.0, 45.0, 9.0)
    assert rows[3]["is_anomaly"] is False and rows[3]["internet"] == 0.0 and rows[3]["clock"] is None
    assert rows[2]["lat"] == 46.0


def test_encode_round_trip(spark):
    from cellwatch.schema import SCORED_SCHEMA

    data = [(5, 1, 1930262400000, 39, 0.1, 0.2, 0.30000000000000004, 1e-4, 12345.6789, 2, 1.0e7 / 3, None)]
    df = spark.createDataFrame(data, SCORED_SCHEMA)
    text = df.select(encode_scored().alias("value")).first()["value"]
    parsed = json.loads(text)
    assert parsed["is_anomaly"] is None and set(parsed) == set(SCORED_SCHEMA.fieldNames())
    back = decoded_records(spark.createDataFrame([(1, text)], "msg_offset bigint, value string")).first()
    assert tuple(back)[1:] == data[0]


def test_only_whole_objects_and_exact_integers(spark):
    values = {
        1: '{"record_id": 1} trailing', 2: '{"record_id": 2}, {"record_id": 3}', 3: '{"record_id": 3}]', 4: "null", 5: "7", 6: '"{}"', 7: '{"record_id": 3}}',
        10: '{"record_id": 9007199254740993.0}', 11: ' {"record_id": 90071992547409930e-1, "square_id": 1.000000000001} ',
    }
    df = spark.createDataFrame(list(values.items()), "msg_offset bigint, value string")
    got = {r["msg_offset"]: (r["record_id"], r["square_id"]) for r in decoded_records(df).collect()}
    assert got == {10: (9007199254740993, None), 11: (9007199254740993, None)}
    assert quarantined(df).count() == 7
