"""Scoring CDR rows against distance detectors.

Scoring is a projection: the detector's centres are literals in the
expression, so a scan, the features and the score run in one code-generated
stage with no shuffle, on batch and streaming input alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.distance import with_nearest, with_nearest_of
from cellwatch.functions.features import with_features
from cellwatch.sources.detectors import Detector

SAVED = object()  # use the detector's own threshold


def verdict(error: Column, threshold: float | None) -> Column:
    """error > threshold, strictly; null when there is no threshold."""
    if threshold is None:
        return F.lit(None).cast("boolean")
    return error > F.lit(float(threshold))


def score(df: DataFrame, detector: Detector, threshold=SAVED) -> DataFrame:
    """Add cluster, error and is_anomaly to rows that have total and hour."""
    thr = detector.threshold if threshold is SAVED else threshold
    staged = with_nearest(df, detector.centres, "_nearest")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("cluster", "error", "is_anomaly")]
    return staged.select(
        *kept,
        F.col("_nearest.cluster").alias("cluster"),
        F.col("_nearest.error").alias("error"),
        verdict(F.col("_nearest.error"), thr).alias("is_anomaly"),
    )


def score_records(df: DataFrame, detector: Detector, threshold=SAVED) -> DataFrame:
    """Features and score for raw CDR rows; rows without a time are dropped."""
    return score(with_features(df), detector, threshold)


def score_by_choice(df: DataFrame, detectors: Sequence[Detector], choice: str = "model_id") -> DataFrame:
    """Like :func:`score`, each row by the detector whose model_id its ``choice`` holds.

    All rows are scored in one pass.  A row without a choice, or whose detector is not
    among ``detectors``, gets nulls."""
    staged = with_nearest_of(df, {d.model_id: d.centres for d in detectors}, choice)
    threshold = F.lit(None).cast("double")
    for d in detectors:
        threshold = F.when(F.col(choice) == F.lit(d.model_id), F.lit(d.threshold)).otherwise(threshold)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("cluster", "error", "is_anomaly")]
    error = F.col("_nearest.error")
    return staged.select(*kept, F.col("_nearest.cluster").alias("cluster"), error.alias("error"), (error > threshold).alias("is_anomaly"))


def summarise_each(df: DataFrame, detectors: Sequence[Detector], summary: Callable[[Detector, Column], dict[str, Column]], by: Sequence[Column] = ()) -> DataFrame:
    """One row per detector, and group if ``by`` is given: model_id and its
    ``summary`` over all rows.

    ``summary`` maps a detector and its error column to named aggregates.  Every
    row is read and scored against all detectors in one pass; each row of
    aggregates is then turned into one row per detector.
    """
    staged = df
    for i, detector in enumerate(detectors):
        staged = with_nearest(staged, detector.centres, f"_nearest{i}")
    found = [F.struct(*[c.alias(n) for n, c in summary(d, F.col(f"_nearest{i}.error")).items()]).alias(f"d{i}") for i, d in enumerate(detectors)]
    each = [F.struct(F.lit(d.model_id).cast("bigint").alias("model_id"), F.col(f"d{i}.*")) for i, d in enumerate(detectors)]
    grouped = staged.groupBy(*by).agg(*found)
    groups = [c for c in grouped.columns if c not in {f"d{i}" for i in range(len(detectors))}]
    return grouped.select(*groups, F.explode(F.array(*each)).alias("d")).select(*groups, "d.*")
