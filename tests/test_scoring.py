"""Scoring semantics and plan shape."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cellwatch.functions.distance import CELLS, cells_of_centres
from cellwatch.functions.features import with_features
from cellwatch.operators.aggregates import verdict_summary
from cellwatch.operators.scoring import score, summarise_each
from cellwatch.sources.detectors import Detector, DetectorCatalog, save_detector


def _brute(total, hour, centres):
    best = None
    for c, ct, ch in sorted(centres):
        dt, dh = total - ct, hour - ch
        d = dt * dt + dh * dh
        if best is None or d < best[0]:
            best = (d, c)
    return best


def test_matches_brute_force_with_ties_and_many_centres(spark):
    rng = random.Random(7)
    centres = [(i, float(rng.randint(0, 50)), float(rng.randint(0, 23))) for i in range(70)]
    centres.append((70, centres[3][1], centres[3][2]))  # an identical centre: ties go to the lower index
    rows = [(float(rng.randint(0, 60)), rng.randint(0, 23)) for _ in range(400)] + [(1e6, 3), (0.0, 0)]
    df = spark.createDataFrame(rows, "total double, hour int")
    got = score(df, Detector(model_id=1, centres=tuple(centres), threshold=100.0)).collect()
    for r in got:
        err, cl = _brute(r["total"], r["hour"], centres)
        assert (r["error"], r["cluster"]) == (err, cl)
        assert r["is_anomaly"] == (err > 100.0)


@pytest.mark.parametrize("kind", ["grid", "dense", "wide", "twins"])
def test_index_equals_comparing_all_centres(spark, kind):
    """At ties, on and beside cell borders and changes of the nearest centre, and for odd rows."""
    rng = random.Random(kind)
    point = {
        "grid": lambda: (rng.randint(0, 40) / 2, rng.randint(0, 23)),
        "dense": lambda: (rng.gauss(100, 1e-3), rng.uniform(0, 23)),
        "wide": lambda: (10 ** rng.uniform(-6, 9), rng.uniform(-5, 30)),
        "twins": lambda: (rng.choice([5.0, 5.0 + 1e-12, 7.25]), rng.choice([3.0, 3.5, 12.0])),
    }[kind]
    centres = [(i, *map(float, point())) for i in range(150)]
    scale, _ = cells_of_centres(centres)
    borders = [((i / scale) ** 2, rng.randrange(24)) for i in range(0, CELLS + 2, 3)]
    pairs = [(*rng.sample(centres, 2), rng.randrange(24)) for _ in range(2000)]
    changes = [((a[1] + b[1]) / 2 + ((h - b[2]) ** 2 - (h - a[2]) ** 2) / (2 * (b[1] - a[1])), h) for a, b, h in pairs if a[1] != b[1]]
    rows = {*borders, *changes}
    rows |= {(math.nextafter(t, way), h) for t, h in rows for way in (-math.inf, math.inf)}
    rows |= {(c[1], h) for c in centres for h in (0, 7, 23)} | {(rng.uniform(-10, 200), rng.randrange(24)) for _ in range(500)}
    rows |= {(t, h) for t in (0.0, -3.0, 1e12, 1e300, -1e10, float("inf")) for h in (0, 12, 23)} | {(5.0, -1), (5.0, 24), (6.0, 99)}
    df = spark.createDataFrame(list(rows), "total double, hour int")
    for r in score(df, Detector(model_id=1, centres=tuple(centres), threshold=1.0)).collect():
        assert (r["error"], r["cluster"]) == _brute(r["total"], r["hour"], centres), r


def test_index_lists_few_centres():
    """Thousands of centres leave a few to compare."""
    rng = random.Random(1)
    centres = [(i, rng.uniform(0, 10_000), rng.uniform(0, 23)) for i in range(5000)]
    _, lists = cells_of_centres(centres)
    assert len(lists) == 24 * (CELLS + 1) + 1 and all(lists)
    assert sum(map(len, lists[:-1])) < 6 * len(lists)


def test_no_centres_and_no_threshold(spark):
    df = spark.createDataFrame([(1.0, 2)], "total double, hour int")
    row = score(df, Detector(model_id=1, centres=(), threshold=None)).first()
    assert row["error"] is None and row["cluster"] is None and row["is_anomaly"] is None


def test_fill_and_drop_rules(spark):
    rows = [(None, 1930262400000, None, None, float("nan"), 1.0, None, 2.0), (5, None, 1, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(
        rows, "square_id int, time_ms bigint, country int, sms_in double, sms_out double, call_in double, call_out double, internet double"
    )
    out = with_features(df).collect()
    assert len(out) == 1
    assert (out[0]["square_id"], out[0]["country"], out[0]["total"], out[0]["hour"]) == (0, 0, 3.0, 0)


def test_scoring_plan_has_no_exchange_or_python(spark):
    df = spark.createDataFrame([(1.0, 2)], "total double, hour int")
    centres = tuple((i, float(i), float(i % 24)) for i in range(100))
    plan = score(df, Detector(model_id=1, centres=centres, threshold=1.0))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_all_detectors_are_scored_in_one_scan(spark, sf001):
    from cellwatch.plans import detection

    for job in (detection.compare_detectors, detection.clustering_cost, detection.max_threshold):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation" in line and "internet" in line]
        assert len(scans) == 1


def test_summaries_of_each_detector_match_single_scores(spark):
    df = spark.createDataFrame([(float(t), h) for t in range(0, 300, 7) for h in (0, 6, 12, 23)], "total double, hour int")
    a = Detector(model_id=1, centres=((0, 20.0, 6.0), (1, 20.0, 18.0)), threshold=50.0)
    b = Detector(model_id=2, centres=((0, 100.0, 12.0), (1, 250.0, 12.0)), threshold=None)
    got = {r["model_id"]: r["cost"] for r in summarise_each(df, [a, b], lambda d, error: {"cost": F.sum(error)}).collect()}
    for d in (a, b):
        assert got[d.model_id] == pytest.approx(sum(r["error"] for r in score(df, d).collect()))


def test_detector_with_thousands_of_centres(spark, tmp_path):
    centres = tuple((i, float(i), float(i % 24)) for i in range(5000))
    save_detector(spark, str(tmp_path / "store"), Detector(model_id=7, centres=centres, threshold=1.0))
    loaded = DetectorCatalog.from_store(spark, str(tmp_path / "store")).fetch(7)
    rows = spark.createDataFrame([(4100.4, 20), (17.5, 3)], "total double, hour int")
    for r in score(rows, loaded).collect():
        want = min(((r["total"] - t) ** 2 + (r["hour"] - h) ** 2, c) for c, t, h in centres)
        assert (r["error"], r["cluster"]) == pytest.approx(want)


def test_a_threshold_without_centres_counts_no_anomalies(spark):
    scored = score(spark.createDataFrame([(1.0, 2)], "total double, hour int"), Detector(model_id=1, threshold=5.0))
    assert verdict_summary(scored, ["hour"]).first()["anomalies"] == 0
    assert verdict_summary(scored, ["hour"], judged=False).first()["anomalies"] is None
