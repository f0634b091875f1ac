"""Day-file and location readers, and time labels in other zones."""

from __future__ import annotations

import os

from cellwatch.functions.time import clock_label, utc_day, utc_hour


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_time_labels(spark):
    times = [(1930262400000,), (1930262459999,), (-1,), (1932768000000,), (None,)]
    df = spark.createDataFrame(times, "t bigint")
    rows = df.select(
        "t", utc_hour("t").alias("h"), utc_day("t").alias("d"),
        clock_label("t").alias("utc"), clock_label("t", "Europe/Rome").alias("rome"),
    ).collect()
    got = {r["t"]: (r["h"], str(r["d"]), r["utc"], r["rome"]) for r in rows}
    assert got[1930262400000] == (0, "2031-03-03", "00:00", "01:00")
    assert got[1930262459999] == (0, "2031-03-03", "00:00", "01:00")
    assert got[-1] == (23, "1969-12-31", "23:59", "00:59")
    assert got[1932768000000][3] == "02:00"  # 2031-04-01 00:00 UTC, summer time in Rome
    assert got[None] == (None, "None", None, None)
