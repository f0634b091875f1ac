"""Fitting distance detectors with Spark ML k-means.

Points are the unscaled pairs (total, hour).  The points are persisted while
k-means iterates over them (each iteration is a pass), and released after.
Cost and threshold are recomputed from the returned centres with the same
scoring expression used everywhere else, so a stored detector reproduces them
exactly.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.scoring import score
from cellwatch.sources.detectors import Detector

log = logging.getLogger(__name__)

FEATURES = ("total", "hour")


@dataclass(frozen=True)
class Fit:
    detector: Detector
    cost: float | None
    threshold: float | None
    seconds: float


def as_vectors(points: DataFrame, cols: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """Pack the feature columns into one ML vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(points.select(*cols))


# Points per partition below which k-means passes gain nothing from more tasks.
POINTS_PER_PARTITION = 4_000


def spread(df: DataFrame) -> DataFrame:
    """Give an iterated-over input enough partitions to use the cores.

    A table in one or two file splits would make every k-means pass use one or
    two cores.  Partitions are added up to one per core, but not below about
    POINTS_PER_PARTITION points each, where task overhead outweighs the work.
    Inputs that already have enough splits are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= cores:
        return df
    want = max(1, min(cores, math.ceil(df.count() / POINTS_PER_PARTITION)))
    return df.repartition(want) if want > current else df


def fit_centres(vectors: DataFrame, k: int, max_iter: int, seed: int | None) -> list[tuple[float, float]]:
    """Centres of a k-means|| fit; fewer than k when the points allow fewer.

    With k = 1 the optimal centre is the mean, computed directly (Spark's
    k-means needs k of at least 2).
    """
    if int(k) == 1:
        row = vectors.select(vector_to_array("features").alias("_v")).agg(
            F.avg(F.col("_v")[0]).alias("t"), F.avg(F.col("_v")[1]).alias("h")
        ).first()
        return [] if row["t"] is None else [(float(row["t"]), float(row["h"]))]
    km = KMeans(k=int(k), maxIter=int(max_iter), initMode="k-means||", featuresCol="features")
    if seed is not None:
        km = km.setSeed(int(seed))
    # K-means unpacks a persisted table row by row in every pass, but keeps the points of any other
    # table itself.  The further column makes this another table, with the same rows in the same order.
    model = km.fit(vectors.select("features", F.lit(1.0).alias("weight")))
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def cost_and_threshold(points: DataFrame, detector: Detector) -> tuple[float | None, float | None]:
    """Sum and maximum of the squared distance of each point to its centre."""
    row = score(points, detector, None).agg(F.sum("error").alias("cost"), F.max("error").alias("threshold")).first()
    return row["cost"], row["threshold"]


def fit_detector(
    points: DataFrame,
    k: int = 100,
    max_iter: int = 100,
    seed: int | None = None,
    **settings,
) -> Fit:
    """Fit k-means on (total, hour) points; threshold = the largest training score."""
    vectors = spread(as_vectors(points)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        started = time.time()
        centres = fit_centres(vectors, k, max_iter, seed)
        seconds = time.time() - started
    finally:
        vectors.unpersist()
    draft = Detector.from_points(centres, None, k=int(k), max_iter=int(max_iter), **settings)
    cost, threshold = cost_and_threshold(points, draft)
    detector = Detector.from_points(centres, threshold, k=int(k), max_iter=int(max_iter), **settings)
    log.info("k-means k=%s fitted %s centres in %.1f s", k, len(centres), seconds)
    return Fit(detector, cost, threshold, seconds)


def elbow(
    points: DataFrame, ks: Sequence[int], max_iter: int = 100, seed: int | None = None, parallel: int = 4
) -> list[tuple[int, int, float]]:
    """(k, centres returned, cost) per candidate k.

    The fits share one persisted copy of the points and run as concurrent
    Spark jobs, so small fits fill the cluster together.
    """
    vectors = spread(as_vectors(points)).persist(StorageLevel.MEMORY_AND_DISK)
    cached = spread(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def one(k: int) -> tuple[int, int, float]:
            centres = fit_centres(vectors, k, max_iter, seed)
            cost, _ = cost_and_threshold(cached, Detector.from_points(centres, None))
            return int(k), len(centres), float(cost or 0.0)

        with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
            return list(pool.map(one, ks))
    finally:
        vectors.unpersist()
        cached.unpersist()
