"""Raw CDR line rules on hand-made lines, odd ones included."""

from __future__ import annotations

import pytest

from cellwatch.functions.lines import accepted_lines, classify_lines, rejected_lines
from cellwatch.sources.detectors import Detector
from cellwatch.streaming.score_feed import score_lines

# Made-up CDR lines for the test: tab-separated square, time, country, five channels.
LINES = [
    (1, "1\t1386025200000\t39\t0.5\t0.25\t1\t2\t8\n"),
    (2, "1\t1386025200000\t0\t0.5\t\t\t\t\n"),
    (3, "2\t1386072000000\t39\t4\t4\t4\t4\t4\r\n"),
    (4, "3\t1386036000000\t\t\t\t\t\t1000"),
    (5, "3\t1386036000000\t39\tNaN\t1\t1\t1\t1\n"),
    (6, "4\t\t39\t1\t1\t1\t1\t1\n"),
    (7, "5\t1386025200000\t39\tabc\t1\t1\t1\t1\n"),
    (8, "6\t1386025200000\t39\n"),
    (9, "7\t1386025200000\t39\t1\t1\t1\t1\t1\t9\n"),
    (10, "\n"),
    (11, "\r\n"),
    (12, "8\t1.386025200E+12\t39\tnan\t1e2\t.5\t5.\t-0\n"),
    (13, "9\t1386025200000.5\t39\t1\t1\t1\t1\t1\n"),
    (14, "10\t1386025200000\t39\t1\t1\t1\t1\t" + "9" * 4000 + "\n"),
    (15, "11\t1386025200000\t3.0\t1,5\t1\t1\t1\t1\n"),
    (16, "12\t1386025200000\t39\t0x1F\t1\t1\t1\t1\n"),
    (17, "13\tNaN\t39\t1\t1\t1\t1\t1\n"),
    (18, "99999999999\t1386025200000\t39\t1\t1\t1\t1\t1\n"),
    (19, "14\t1386025200000\t39\t1\t1\t1\t1\t1\nsecond line\tignored\n"),
    (20, "15\t1386025200000\t39\t n/a\t1\t1\t1\t1\n"),
]

REASONS = {6: "no_time", 7: "not_a_number", 8: "field_count", 9: "field_count", 10: "blank", 11: "blank",
           13: "not_a_number", 14: "not_a_number", 15: "not_a_number", 16: "not_a_number",
           17: "not_a_number", 18: "not_a_number", 20: "not_a_number"}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "msg_offset bigint, value string")


def test_reasons(lines):
    got = {r["msg_offset"]: r["reason"] for r in rejected_lines(lines).collect()}
    assert got == REASONS


def test_accepted_values(lines):
    rows = {r["msg_offset"]: r for r in accepted_lines(lines).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 12, 19}
    assert rows[2]["sms_out"] == 0.0 and rows[2]["internet"] == 0.0
    assert rows[4]["country"] == 0 and rows[4]["internet"] == 1000.0
    assert rows[5]["sms_in"] == 0.0
    assert rows[12]["time_ms"] == 1386025200000
    assert (rows[12]["sms_in"], rows[12]["sms_out"], rows[12]["call_in"], rows[12]["call_out"]) == (0.0, 100.0, 0.5, 5.0)
    assert rows[19]["square_id"] == 14


def test_accepted_plus_rejected_is_everything(lines):
    classified = classify_lines(lines)
    assert classified.count() == len(LINES)
    assert accepted_lines(lines).count() + rejected_lines(lines).count() == len(LINES)


def test_scores_of_fixed_centres(lines):
    centres = ((0, 20.0, 6.0), (1, 20.0, 18.0), (2, 100.0, 12.0), (3, 250.0, 12.0))
    detector = Detector(model_id=1, centres=centres, threshold=1000.0)
    scored, _ = score_lines(lines, detector)
    got = {r["record_id"]: (r["cluster"], r["error"]) for r in scored.collect()}
    assert got[1] == (1, 93.0625)
    assert got[2] == (1, 405.25)
    assert got[3] == (0, 36.0)
    assert got[4] == (3, 562600.0)
    assert got[5] == (0, 272.0)


def test_hour_ignores_session_zone(spark, lines):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        detector = Detector(model_id=1, centres=((0, 0.0, 0.0),), threshold=None)
        scored, _ = score_lines(lines, detector)
        row = scored.where("record_id = 1").first()
        assert row["error"] == 11.75 ** 2 + 23 ** 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
