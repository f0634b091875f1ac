"""The record history keeps each distinct row once, however files are loaded."""

from __future__ import annotations

from pyspark.sql.classic.dataframe import DataFrame

from cellwatch.plans.history import load_history

SCHEMA = (
    "square_id int, time_ms bigint, country int, sms_in double, sms_out double, call_in double, call_out double, "
    "internet double, source_file string"
)
DAY_MS = 86_400_000
NAN = float("nan")


def _row(time_ms, internet, file):
    return (1, time_ms, 39, None, 0.5, None, 1.0, internet, file)


FIRST = [_row(0, None, "a"), _row(0, None, "a"), _row(0, NAN, "a"), _row(0, NAN, "a"), _row(None, 1.0, "a")]
SECOND = [_row(DAY_MS - 1, 2.0, "b"), _row(DAY_MS, 2.0, "b"), _row(0, None, "b"), _row(-1, 2.0, "b")]


def _load(spark, folder, *files):
    for rows in files:
        history = load_history(spark.createDataFrame(rows, SCHEMA), folder)
    return sorted((str(r["day"]), r["time_ms"], repr(r["internet"]), r["source_file"]) for r in history.collect())


def test_each_distinct_row_once_in_any_order(spark, tmp_path):
    want = [
        ("1969-12-31", -1, "2.0", "b"),
        ("1970-01-01", 0, "None", "a"),
        ("1970-01-01", 0, "None", "b"),
        ("1970-01-01", 0, "nan", "a"),
        ("1970-01-01", DAY_MS - 1, "2.0", "b"),
        ("1970-01-02", DAY_MS, "2.0", "b"),
    ]
    assert _load(spark, f"{tmp_path}/one", FIRST, SECOND, FIRST) == want
    assert _load(spark, f"{tmp_path}/two", SECOND, FIRST) == want
    assert spark.read.parquet(f"{tmp_path}/one/no-time").count() == 1


def test_a_load_reads_and_writes_only_its_days(spark, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(DataFrame, "subtract", lambda a, b, plain=DataFrame.subtract: read.append(b._jdf.queryExecution().executedPlan().toString()) or plain(a, b))
    folder = f"{tmp_path}/days"
    for day in range(4):
        rows = [_row(day * DAY_MS + i, float(i), "a") for i in range(400)]
        load_history(spark.createDataFrame(rows, SCHEMA).repartition(40), folder)
    load_history(spark.createDataFrame([_row(2 * DAY_MS, 7.0, "late")], SCHEMA), folder)
    assert "PartitionFilters: [isnotnull(day" in read[-1] and "= 1970-01-03)]" in read[-1]
    files = spark.read.parquet(f"{folder}/history").inputFiles()
    assert len(files) <= 4 * 2 + 1
