"""Daily refits: each file is tested with the detector of the file before it."""

from __future__ import annotations

import pytest

from cellwatch.plans.backtest import daily_refit_backtest
from cellwatch.schema import CDR_RECORD_SCHEMA
from cellwatch.sources.detectors import DetectorCatalog

# Made-up records: (hour, internet) of three files, the last with two rows without a time.
DAYS = {
    "cdr-activity-2031-03-03.tsv": [(0, 1.0), (0, 3.0), (12, 50.0), (12, 50.0)],
    "cdr-activity-2031-03-04.tsv": [(0, 2.0), (12, 58.0), (12, 51.0)],
    "cdr-activity-2031-03-06.tsv": [(0, 2.0), (12, 500.0), (None, 9.0), (None, 900.0)],
}


@pytest.mark.parametrize("k", [2, 40])
def test_each_file_is_tested_with_the_detector_before(spark, tmp_path, k):
    rows = [(1, None if h is None else h * 3_600_000, 39, None, None, 0.0, 0.0, x, f) for f, day in DAYS.items() for h, x in day]
    spark.createDataFrame(rows, CDR_RECORD_SCHEMA).write.parquet(f"{tmp_path}/cdr_records.parquet")
    got = sorted(daily_refit_backtest(spark, str(tmp_path), k=k, store=f"{tmp_path}/store").collect())
    stored = sorted(DetectorCatalog.from_store(spark, f"{tmp_path}/store").fetch_all(), key=lambda d: d.training_day)
    assert len(got) == len(stored) == 2
    for row, detector, (file, day), (tested, later) in zip(got, stored, DAYS.items(), list(DAYS.items())[1:]):
        assert (row["training_file"], row["tested_file"], row["training_rows"]) == (file, tested, len(day))

        def error(h, x):
            return min((x - t) ** 2 + (h - c) ** 2 for _, t, c in detector.centres)

        judged = [error(h, x) for h, x in later if h is not None]
        assert row["cost"] == pytest.approx(sum(error(*r) for r in day)) and row["threshold"] == pytest.approx(max(error(*r) for r in day))
        assert (row["tested_rows"], row["anomalies"]) == (len(judged), sum(e > detector.threshold for e in judged))
        assert row["centres"] == len(detector.centres)
