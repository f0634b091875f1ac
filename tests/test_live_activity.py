"""Hourly activity under late and repeated records, and a feed scored by a detector trained for it."""

from __future__ import annotations

from cellwatch.plans import streams
from cellwatch.sources.detectors import  save_detector
from cellwatch.sources.topics import Topic

TOPIC = "msg_offset bigint, ingest_ts timestamp, value string"
HOUR = 3_600_000


def test_hours_are_corrected_across_restarts(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    sent = 0

    def send(*lines: str) -> dict:
        nonlocal sent
        rows = [(sent + i, None, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(log)
        sent += len(lines)
        sink = streams.run_live_activity(spark, "", out, records=Topic("realtime", path=log))
        return {(r["square_id"], r["hour_ms"] // HOUR): tuple(r)[2:] for r in sink.current(spark).collect()}

    # made-up records; -0 equals 0, so the second line is the first one sent again
    assert send(f"5\t{HOUR}\t39\t1\t2\t0\t4\t8", f"5\t{HOUR}\t39\t1\t2\t-0\t4\t8.0", "no record") == {(5, 1): (1, 3.0, 4.0, 8.0)}
    assert send(f"5\t{9 * HOUR}\t39\t\t\t\t\t1")[5, 9] == (1, 0.0, 0.0, 1.0)
    late = send(f"5\t{2 * HOUR - 1}\t39\t1\t\t\t\t", f"5\t{HOUR}\t39\t1\t2\t0\t4\t8", "\t-1\t\t\t\t\t\t")
    assert late == {(5, 1): (2, 4.0, 4.0, 8.0), (5, 9): (1, 0.0, 0.0, 1.0), (0, -1): (1, 0.0, 0.0, 0.0)}
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["msg_offset"], r["value"], r["reason"]) for r in aside] == [(2, "no record", "field_count")]
