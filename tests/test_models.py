"""Fitting, storing and reloading detectors; contrast detectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from cellwatch.operators.kmeans import elbow, fit_detector
from cellwatch.operators.scoring import score
from cellwatch.session import run_folder
from cellwatch.sources.detectors import Detector, DetectorCatalog, save_detector


def test_known_clusters(spark):
    pts = spark.createDataFrame([(1.0, 0), (3.0, 0), (99.0, 12), (101.0, 12)], "total double, hour int")
    fit = fit_detector(pts, k=2, max_iter=20, seed=1, model_id=5)
    assert sorted((t, h) for _, t, h in fit.detector.centres) == [(2.0, 0.0), (100.0, 12.0)]
    assert fit.cost == 4.0 and fit.threshold == 1.0
    probe = spark.createDataFrame([(3.0, 0), (4.0, 0)], "total double, hour int")
    flags = {r["total"]: (r["error"], r["is_anomaly"]) for r in score(probe, fit.detector).collect()}
    assert flags == {3.0: (1.0, False), 4.0: (4.0, True)}


def test_fewer_centres_than_k(spark):
    pts = spark.createDataFrame([(1.0, 0), (1.0, 0), (5.0, 3)], "total double, hour int")
    fit = fit_detector(pts, k=10, max_iter=10, seed=1, model_id=6)
    assert 1 <= len(fit.detector.centres) <= 10
    assert fit.threshold is not None and fit.threshold >= 0


def test_save_replace_and_reload(spark):
    store = run_folder(spark, "test-store")
    a = Detector(model_id=7, centres=((0, 20.0, 6.0), (1, 250.0, 12.0)), threshold=5.0, k=2, max_iter=10)
    save_detector(spark, store, a)
    save_detector(spark, store, a)
    b = Detector(model_id=8, centres=(), threshold=None, k=3, max_iter=10)
    save_detector(spark, store, b)
    catalog = DetectorCatalog.from_store(spark, store)
    assert catalog.centre_table(7).count() == 2
    assert catalog.fetch(7).centres == a.centres and catalog.fetch(7).threshold == 5.0
    assert catalog.fetch(8).centres == ()
    assert catalog.models.count() == 2
    pts = spark.createDataFrame([(float(t), h) for t in range(0, 300, 13) for h in (0, 11, 23)], "total double, hour int")
    before = sorted(tuple(r) for r in score(pts, a).collect())
    after = sorted(tuple(r) for r in score(pts, catalog.fetch(7)).collect())
    assert before == after


def test_elbow_laws(spark):
    pts = spark.createDataFrame([(float(i % 7), i % 3) for i in range(200)], "total double, hour int")
    rows = elbow(pts, [1, 3, 30], max_iter=20, seed=2, parallel=3)
    distinct = 21
    for k, centres, cost in rows:
        assert 1 <= centres <= k and cost >= 0
        if centres == distinct:
            assert cost == 0


def test_k_means_keeps_the_points_itself(spark, monkeypatch):
    """It does so only for a table that isn't persisted; others are unpacked again in every pass."""
    levels, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, vectors: levels.append(vectors.storageLevel) or fit(self, vectors))
    pts = spark.createDataFrame([(float(i), i % 3) for i in range(20)], "total double, hour int")
    fit_detector(pts, k=2, max_iter=2, seed=1, model_id=9)
    elbow(pts, [2, 3], max_iter=2, seed=1)
    assert len(levels) == 3 and not any(level.useMemory or level.useDisk for level in levels)
