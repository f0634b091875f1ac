"""Values that only look valid, in raw lines and in JSON messages."""

from __future__ import annotations

import pytest

from cellwatch.functions.lines import classify_lines
from cellwatch.functions.messages import decode_records

GOOD = ["3", "1386025200000", "39", "1", "2", "3", "4", "5"]


def line(**changed: str) -> str:
    fields = list(GOOD)
    for place, text in changed.items():
        fields[int(place[1:])] = text
    return "\t".join(fields)


@pytest.mark.parametrize(
    "text, reason",
    [
        (line(), None),
        (line(f3="1\r"), "not_a_number"),
        (line() + "\r\r\n", "not_a_number"),
        (line() + "\r\n", None),
        (line(f1="1386025200000.00001"), "not_a_number"),
        (line(f0="3.00000000000000000001"), "not_a_number"),
        (line(f0="3.000"), None),
        (line(f1="1.3860252E12"), None),
        (line(f0="1200E-2"), None),
        (line(f0="1205E-2"), "not_a_number"),
        (line(f0="0.0E-3"), None),
    ],
)
def test_line_rules(spark, text, reason):
    got = classify_lines(spark.createDataFrame([(text,)], "value string")).first()
    assert got["reason"] == reason


@pytest.mark.parametrize(
    "message, square, flag",
    [
        ('{"square_id": 625, "is_anomaly": true}', 625, True),
        ('{"square_id": 625.0, "is_anomaly": false}', 625, False),
        ('{"square_id": "625", "is_anomaly" : "true"}', None, None),
        ('{"square_id": 1, "is_anomaly": true, "more": {"is_anomaly": "x"}}', 1, True),
    ],
)
def test_json_kinds(spark, message, square, flag):
    got = decode_records(spark.createDataFrame([(message,)], "value string")).first()["rec"]
    assert (got["square_id"], got["is_anomaly"]) == (square, flag)
