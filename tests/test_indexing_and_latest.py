"""Dense positions and newest distinct records against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from cellwatch.operators.indexing import dense_index, prefix_sums
from cellwatch.operators.latest import latest_distinct


@pytest.mark.parametrize("slots", [None, 1, 17, 200])
def test_dense_index_over_any_number_of_partitions(spark, slots):
    keys = random.Random(3).sample(range(10**9), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    got = {r["k"]: r["row_index"] for r in dense_index(df, "k", slots=slots).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_dense_index_within_groups(spark):
    """A group over many partitions, small ones, a null group, null and repeated keys."""
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b", None]), rng.choice([None, *range(50)])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(5)
    got = dense_index(df, "k", "place", within=["g"], size="n", slots=23).collect()
    for group, n in Counter(g for g, _ in rows).items():
        own = sorted((r for r in got if r["g"] == group), key=lambda r: r["place"])
        assert [r["place"] for r in own] == list(range(n)) and {r["n"] for r in own} == {n}
        keys = [-1 if r["k"] is None else r["k"] for r in own]
        assert keys == sorted(-1 if k is None else k for g, k in rows if g == group)
    assert dense_index(df.limit(0), "k", within=["g"]).count() == 0


@pytest.mark.parametrize("slots", [None, 9])
def test_prefix_sums_with_weights(spark, slots):
    rows = [(float(v), w) for v, w in zip(range(100, 0, -1), [1, 1000, 3] * 34)]
    df = spark.createDataFrame(rows, "v double, w bigint")
    got = {r["v"]: r["start"] for r in prefix_sums(df, "v", "w", slots=slots).collect()}
    running, want = 0, {}
    for v, w in sorted(rows):
        want[v] = running
        running += w
    assert got == want


def test_latest_distinct_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(off, rng.choice([None] + list(range(12))), f"x{off}") for off in range(300)]
    df = spark.createDataFrame(rows, "off bigint, rec bigint, payload string")
    for n in (1, 5, 12, 20):
        got = [r["off"] for r in latest_distinct(df, "rec", "off", n, start=2).collect()]
        newest = {}
        for off, rec, _ in rows:
            if rec is not None:
                newest[rec] = max(off, newest.get(rec, -1))
        want = sorted(newest.values(), reverse=True)[:n]
        assert sorted(got, reverse=True) == want


def test_row_index_sorts_no_rows_in_one_task(spark, sf001):
    """Only the table of one row per partition is summed in a single task."""
    feed = spark.read.parquet(os.path.join(sf001, "cdr_feed.parquet")).select("msg_offset")
    plan = dense_index(feed, "msg_offset")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") > 0
    for window in plan.split("Window ")[1:]:
        below = window.split("\n", 1)[1]
        assert "Aggregate [_slot" in below or "Window" in below
    assert "Sort" not in plan
