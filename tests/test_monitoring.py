"""Detector drift against scores computed one detector at a time."""

from __future__ import annotations

from collections import Counter

from cellwatch.functions.time import utc_day
from cellwatch.operators.scoring import score_records
from cellwatch.plans.monitoring import detector_drift
from cellwatch.sources import tables
from cellwatch.sources.detectors import DetectorCatalog


def test_drift_matches_single_detectors(spark, sf0001):
    got = {(r["model_id"], str(r["day"])): (r["rows"], r["anomalies"]) for r in detector_drift(spark, sf0001).collect()}
    catalog = DetectorCatalog.from_tables(spark, sf0001)
    want = {}
    for model in catalog.fetch_all():
        scored = score_records(tables.cdr_records(spark, sf0001), model).select(utc_day("time_ms").alias("day"), "error").collect()
        rows = Counter(str(r["day"]) for r in scored)
        high = Counter(str(r["day"]) for r in scored if model.threshold is not None and (r["error"] or 0) > model.threshold)
        want |= {(model.model_id, d): (n, None if model.threshold is None else high[d]) for d, n in rows.items() if d > model.training_day}
    assert got == want
