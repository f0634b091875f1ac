"""Result-topic jobs against a plain-Python reading of the same messages."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from cellwatch.plans import live_feed
from cellwatch.plans.detection import anomaly_map_export, encode_results, score_cdr_batch
from cellwatch.operators.feed import decoded_records
from cellwatch.schema import SCORED_SCHEMA

INTS = {"record_id", "square_id", "time_ms", "country", "cluster"}
FLOATS = {"sms_in", "sms_out", "call_in", "call_out", "internet", "error"}


def _whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v)
    return None


def _decode(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in SCORED_SCHEMA.fieldNames():
        v = obj.get(name)
        if name in INTS:
            out[name] = _whole(v)
        elif name in FLOATS:
            out[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[name] = v if isinstance(v, bool) else None
    return out


def _r3(x):
    if x == 0 or x != x:
        return x
    p = 10.0 ** (2 - math.floor(math.log10(x)))
    return math.floor(x * p + 0.5) / p


@pytest.fixture(scope="module")
def expected(sf0001):
    msgs = pq.read_table(os.path.join(sf0001, "result_messages.parquet")).to_pylist()
    cells = {}
    for c in pq.read_table(os.path.join(sf0001, "grid_cells.parquet")).to_pylist():
        cells[c["square_id"]] = (c["lat"], c["lon"])
    feed = []
    for m in msgs:
        rec = _decode(m["value"])
        if rec is None:
            continue
        t = rec["time_ms"]
        clock = None if t is None else "%02d:%02d" % ((t % 86400000) // 3600000, (t % 3600000) // 60000)

        def z(k):
            return 0.0 if rec[k] is None else rec[k]

        lat, lon = cells.get(rec["square_id"], (None, None))
        feed.append({
            "msg_offset": m["msg_offset"], "record_id": rec["record_id"], "square_id": rec["square_id"],
            "clock": clock, "sms": z("sms_in") + z("sms_out"), "calls": z("call_in") + z("call_out"),
            "internet": z("internet"), "lat": lat, "lon": lon, "is_anomaly": bool(rec["is_anomaly"]),
            "_rec": rec,
        })
    return feed


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_matches_python(spark, sf0001, expected):
    got = {r["msg_offset"]: r.asDict() for r in live_feed.decode_results(spark, sf0001).collect()}
    assert set(got) == {f["msg_offset"] for f in expected}
    for f in expected:
        for k, v in f["_rec"].items():
            assert _same(got[f["msg_offset"]][k], v), (f["msg_offset"], k)


def test_relay_matches_python(spark, sf0001, expected):
    got = {r["msg_offset"]: r.asDict() for r in live_feed.relay_records(spark, sf0001).collect()}
    for f in expected:
        row = got[f["msg_offset"]]
        for k in ("record_id", "square_id", "clock", "sms", "calls", "internet", "lat", "lon", "is_anomaly"):
            assert _same(row[k], f[k]), (f["msg_offset"], k)


def test_latest_and_points_match_python(spark, sf0001, expected):
    newest = {}
    for f in expected:
        if f["record_id"] is not None:
            if f["record_id"] not in newest or f["msg_offset"] > newest[f["record_id"]]:
                newest[f["record_id"]] = f["msg_offset"]
    want = sorted(newest.values(), reverse=True)[:7]
    got = sorted((r["msg_offset"] for r in live_feed.latest_records(spark, sf0001).collect()), reverse=True)
    assert got == want
    located = [f for f in expected if f["lat"] is not None and f["lon"] is not None]
    points = {r["msg_offset"]: json.loads(r["feature"]) for r in live_feed.geojson_points(spark, sf0001).collect()}
    assert set(points) == {f["msg_offset"] for f in located}
    for f in located:
        p = points[f["msg_offset"]]
        assert p["geometry"]["coordinates"] == [f["lon"], f["lat"]]
        assert p["properties"] == {"record_id": f["record_id"], "is_anomaly": f["is_anomaly"]}
    top = sorted(r["msg_offset"] for r in live_feed.map_latest_points(spark, sf0001).collect())
    assert top == sorted(f["msg_offset"] for f in located)[-10:]


def test_table_matches_python(spark, sf0001, expected):
    rows = sorted(expected, key=lambda f: f["msg_offset"])
    want = {}
    for i, f in enumerate(rows):
        want[f["msg_offset"]] = (i + 1, f["clock"], _r3(f["sms"]), _r3(f["calls"]), _r3(f["internet"]), f["is_anomaly"])
    got = live_feed.feed_table_latest(spark, sf0001).collect()
    assert sorted(r["msg_offset"] for r in got) == [f["msg_offset"] for f in rows[-7:]]
    for r in got:
        w = want[r["msg_offset"]]
        assert (r["id"], r["clock"], r["sms"], r["calls"], r["internet"], r["is_anomaly"]) == w


def test_encode_round_trip_on_table(spark, sf0001):
    scored = score_cdr_batch(spark, sf0001)
    cols = ["square_id", "time_ms", "country", "sms_in", "sms_out", "call_in", "call_out", "internet", "cluster", "error", "is_anomaly"]
    from pyspark.sql import functions as F

    messages = encode_results(spark, sf0001).withColumn("msg_offset", F.monotonically_increasing_id())
    back = decoded_records(messages).select(*cols)
    assert back.count() == scored.count()
    assert back.exceptAll(scored.select(*cols)).count() == 0


def test_map_export_matches_scores(spark, sf0001):
    from pyspark.sql import functions as F

    features = anomaly_map_export(spark, sf0001).collect()
    flagged = score_cdr_batch(spark, sf0001).where(F.col("is_anomaly")).collect()
    cells = {c["square_id"]: (c["lat"], c["lon"]) for c in pq.read_table(os.path.join(sf0001, "grid_cells.parquet")).to_pylist()}
    want = sorted((r["square_id"], r["time_ms"], r["error"]) for r in flagged if r["square_id"] in cells)
    assert sorted((r["square_id"], r["time_ms"], r["error"]) for r in features) == want
    for r in features:
        f = json.loads(r["feature"])
        assert f["geometry"]["coordinates"] == [cells[r["square_id"]][1], cells[r["square_id"]][0]]
        assert f["properties"] == {"square_id": r["square_id"], "time_ms": r["time_ms"], "error": r["error"]}
