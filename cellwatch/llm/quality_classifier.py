"""Quality classifier: kernel ridge scores over document statistics.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics.  Each partition of the training rows sums its own part of the normal
equations; their total gives the ridge weights.  Isotonic regression on rows
kept apart turns the scores into probabilities of good quality.

Defined cases: null and empty texts get the score of a text without words;
without labels of both classes every text scores the share of good labels (0.5
without labels); every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.llm.common import bounded_sample, held_out
from cellwatch.llm.text_statistics import STATISTICS, features, statistics_column, text_statistics
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

FIT_ROWS = 30_000  # labelled documents to learn from, at most
FIT_PARTITIONS = 8
FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
GOOD_SCORE = 0.3  # documents scoring at least this count as good
SEED = 42


@dataclass
class FourierMap:
    """Standardisation and random frequencies of the kernel approximation."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, scale: np.ndarray) -> FourierMap:
        rng = np.random.default_rng(SEED)
        frequencies = rng.normal(0, 1 / KERNEL_WIDTH, (len(mean), FOURIER_FEATURES))
        return cls(mean, np.where(scale > 1e-9, scale, 1.0), frequencies, rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -10, 10)
        waves = np.sqrt(2 / FOURIER_FEATURES) * np.cos(z @ self.frequencies + self.phases)
        return np.column_stack([waves, np.ones(len(x))])


def isotonic_steps(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of ``target``: scores and their values."""
    at, where = np.unique(scores, return_inverse=True)
    weights = np.bincount(where).astype(float)
    means = np.bincount(where, weights=target) / weights
    pools: list[list[float]] = []  # value, weight, scores covered
    for value, weight in zip(means, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return at, np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


@dataclass
class QualityClassifier:
    fourier: FourierMap | None
    weights: np.ndarray
    at: np.ndarray
    value: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.fourier is None:
            return np.full(len(statistics), self.value[0])
        return np.clip(np.interp(self.fourier(features(statistics)) @ self.weights, self.at, self.value), 0, 1)


def _normal_equations(fourier: FourierMap, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = FOURIER_FEATURES + 1
    gram, moment = np.zeros((size, size)), np.zeros(size)
    for batch in batches:
        table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        x = fourier(features(table[:, 1:]))
        gram += x.T @ x
        moment += x.T @ table[:, 0]
    yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()]), pa.array([moment.tobytes()])], ["gram", "moment"])


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityClassifier:
    """Learn from at most ``fit_rows`` labelled documents that are not held out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out("doc_id")).select("doc_id", "quality")
    sample = F.broadcast(bounded_sample(known, "doc_id", fit_rows))  # bounded by fit_rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(
        (F.xxhash64(F.lit("calibrate"), "doc_id") % 4 == 0).alias("calibrate"), "quality", statistics_column("text").alias("s")
    )
    rows = materialize(rows.select("calibrate", "quality", "s.*").repartition(FIT_PARTITIONS), "quality-sample")
    learn = rows.where(~F.col("calibrate")).drop("calibrate")
    table = np.array([tuple(r) for r in rows.collect()], np.float64).reshape(-1, 2 + len(STATISTICS))  # numbers of at most fit_rows rows
    apart, target, x = table[:, 0] == 1, table[:, 1], features(table[:, 2:])
    if len(np.unique(target[apart])) < 2 or len(np.unique(target[~apart])) < 2:
        return QualityClassifier(None, np.empty(0), np.empty(0), np.array([target.mean() if len(target) else 0.5]))
    fourier = FourierMap.draw(x[~apart].mean(axis=0), x[~apart].std(axis=0))
    parts = learn.mapInArrow(lambda batches: _normal_equations(fourier, batches), "gram binary, moment binary").collect()  # one row for each of FIT_PARTITIONS
    moment = sum(np.frombuffer(p["moment"]) for p in parts)
    gram = sum(np.frombuffer(p["gram"]) for p in parts).reshape(len(moment), -1)
    weights = np.linalg.solve(gram + RIDGE * np.eye(len(moment)), moment)
    return QualityClassifier(fourier, weights, *isotonic_steps(fourier(x[apart]) @ weights, target[apart]))


def score_column(model: QualityClassifier, text: str = "text") -> Column:
    """Calibrated probability that each text is of good quality."""

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        found = [astuple(text_statistics(t)) for t in texts.to_pylist()]
        return pa.array(model.scores(np.array(found, np.float64).reshape(-1, len(STATISTICS))))

    return scores(F.col(text))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and class."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def keep_likely_good(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """``docs`` without those that the classifier counts as bad.

    It learns from the labelled ones among ``examples``, by default ``docs``.  Where
    bad documents were already removed from ``docs``, examples should still hold them."""
    model = fit_quality_classifier(docs if examples is None else examples, labels)
    return docs.where(score_column(model) >= GOOD_SCORE)
