"""Quality rules: an isolation forest on each text's rule statistics.

Random splits isolate unusual rows early, so a short mean path through the
trees marks an anomalous document.  The trees isolate the good documents among the
labelled ones.  Their cuts are random, so all that a tree learns is how many documents
lie at each node: Spark counts every labelled document, a few levels of all trees at a time.
The score above which a document is rejected is set on the same labels, all of them, so
that it parts bad from good and at most ``MAX_GOOD_REJECTED`` of the good ones go.

The statistics are dealt to two groups of trees, one for marks and layout and one for
words, each with its own threshold: a document goes if either finds it unusual.  In one
group, trees that split by words hide what symbols and capitals show.

Defined cases: null and empty texts fail the base rules; without usable labels
only the base rules reject; every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.llm.text_statistics import STATISTICS, base_failed, features, statistics_column, text_statistics
from cellwatch.sources.tables import read_table

TREES = 100
FINENESS = 256  # a node is split while it holds two or more of so many usual rows
LEVELS_A_COUNT = 4  # levels that the trees grow between two counts of the rows
SCORE_STEPS = 10_000  # thresholds are whole steps, so that setting one needs only a count for each
MAX_GOOD_REJECTED = 0.005
SEED = 42

# Columns of ``features`` and how far their range is widened, in parts of its width: junk
# can have longer words or fewer different ones than any labelled document.
GROUPS = (
    ((2, 3, 6, 8), 0.0),  # symbols, repeated lines, capitals, exclamation marks
    ((0, 1, 4, 5, 7), 1.0),  # length, word length, repeated words, vocabulary, sentence marks
)


def _unsuccessful(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    longer = 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n > 2, longer, n - 1)


@dataclass
class IsolationForest:
    """Trees in flat arrays: node i sends a row to ``child[i]`` if its value in
    ``column[i]`` is at most ``cut[i]``, else to ``child[i] + 1``.  At a leaf
    ``column`` is -1 and ``length`` is the path length."""

    roots: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    norm: float

    @classmethod
    def grow(cls, count: Callable[[IsolationForest, int], np.ndarray], usual: int, low: np.ndarray, high: np.ndarray, trees: int = TREES, rows: int = FINENESS, seed: int = SEED) -> IsolationForest:
        """Split the box from ``low`` to ``high`` at random until each node holds less than
        two of ``rows`` usual rows.  Cuts fall anywhere in a node's box, so regions without
        usual rows are cut off early even if many usual rows crowd there.

        There are ``usual`` rows in all; ``count(forest, first)`` gives how many lie at each
        leaf, for the nodes from ``first`` on.  It is asked once for every few levels, and
        splits that prove too fine are taken back."""
        rng = np.random.default_rng(seed)
        rows = min(rows, usual)
        depth = 2 * int(np.ceil(np.log2(max(rows, 2))))
        norm = float(_unsuccessful(rows)) or 1.0
        none = np.zeros(trees, int)
        forest = cls(np.arange(trees), none - 1, none.astype(float), none, none + norm, norm)
        level, nodes, lo, hi = 0, forest.roots, np.tile(low, (trees, 1)), np.tile(high, (trees, 1))
        while len(nodes) and (high > low).any():
            first = len(forest.column)
            layers = [(nodes, lo, hi)]
            for _ in range(LEVELS_A_COUNT):
                layers.append(forest._split(*layers[-1], rng))
            held = count(forest, first)
            for parents, *_ in layers[-2:0:-1]:
                child = forest.child[parents] - first
                held[parents - first] = held[child] + held[child + 1]
            kept, is_open = np.ones(len(forest.column), bool), np.ones(len(nodes), bool)
            for nodes, lo, hi in layers[1:]:
                level += 1
                reached = np.repeat(is_open, 2)
                share = held[nodes - first] * rows / usual
                is_open = reached & (share >= 2) & (level < depth)
                forest.length[nodes] = level + _unsuccessful(share)
                forest.column[nodes[~is_open]] = -1
                kept[nodes[~reached]] = False
            number = np.cumsum(kept) - 1
            nodes, lo, hi = number[nodes[is_open]], lo[is_open], hi[is_open]
            forest.column, forest.cut, forest.length = forest.column[kept], forest.cut[kept], forest.length[kept]
            forest.child = number[forest.child[kept]]
            forest.column[nodes] = -1
        return forest

    def _split(self, nodes: np.ndarray, lo: np.ndarray, hi: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut each node's box in two; the new nodes, in pairs, and their boxes."""
        each, first, new = np.arange(len(nodes)), len(self.column), np.zeros(2 * len(nodes), int)
        column = np.argmax((1 + rng.random(lo.shape)) * (hi > lo), axis=1)
        cut = rng.uniform(lo[each, column], hi[each, column])
        self.column[nodes], self.cut[nodes], self.child[nodes] = column, cut, first + 2 * each
        self.column, self.child = np.append(self.column, new - 1), np.append(self.child, new)
        self.cut, self.length = np.append(self.cut, new), np.append(self.length, new)
        lo, hi = np.repeat(lo, 2, axis=0), np.repeat(hi, 2, axis=0)
        hi[2 * each, column] = lo[2 * each + 1, column] = cut
        return first + np.arange(len(new)), lo, hi

    @classmethod
    def fit(cls, usual: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, rows: int = FINENESS, seed: int = SEED) -> IsolationForest:
        """:meth:`grow` for ``usual`` rows in one array."""
        return cls.grow(lambda forest, first: forest.rows_at(usual, first), len(usual), low, high, trees, rows, seed)

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf that every row comes to."""
        for root in self.roots:
            node = np.full(len(x), root)
            inside = np.arange(len(x))
            while len(inside := inside[self.column[node[inside]] >= 0]):
                at = node[inside]
                node[inside] = self.child[at] + (x[inside, self.column[at]] > self.cut[at])
            yield node

    def rows_at(self, x: np.ndarray, first: int) -> np.ndarray:
        """Number of rows at each leaf, for the nodes from ``first`` on."""
        found = np.zeros(len(self.column) - first, int)
        for leaf in self.leaves(x):
            found += np.bincount(leaf[leaf >= first] - first, minlength=len(found))
        return found

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores, near 1 for rows isolated at once."""
        total = np.zeros(len(x))
        for leaf in self.leaves(x):
            total += self.length[leaf]
        return 2.0 ** (-total / len(self.roots) / self.norm)


@dataclass
class QualityRules:
    """Fitted forests, each with its columns and rejection threshold; none rejects nothing."""

    forests: tuple[tuple[tuple[int, ...], IsolationForest, float], ...] = ()

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Anomaly scores in parts of the threshold: above 1 a document is rejected."""
        x = features(statistics)
        parts = [forest.score(x[:, list(columns)]) / threshold for columns, forest, threshold in self.forests]
        return np.max(parts, axis=0) if parts else np.zeros(len(x))


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, all_bad: int, max_good_rejected: float = MAX_GOOD_REJECTED) -> float:
    """The score above which most bad rows and the fewest good rows lie, among
    those that reject at most ``max_good_rejected`` of the good rows.

    ``good`` and ``bad`` are the numbers of rows with each of the ``scores``.
    ``all_bad`` also counts bad rows that are rejected already, so that the last few
    aren't paid for with many good ones."""
    if not good.sum():
        return float("inf")
    order = np.argsort(-scores)
    scores, good, bad = scores[order], good[order], bad[order]
    lost, caught = (np.cumsum(good) - good) / good.sum(), (np.cumsum(bad) - bad) / max(all_bad, 1)
    usable = (good > 0) & (lost <= max_good_rejected)
    return float(scores[usable][np.argmax((caught - 10 * lost)[usable])])


def _matrix(column: pa.Array, columns: tuple[int, ...]) -> np.ndarray:
    """The chosen ``columns`` of a column of feature lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)[:, list(columns)]


def grow_forest(usual: DataFrame, n_usual: int, columns: tuple[int, ...], low: np.ndarray, high: np.ndarray) -> IsolationForest:
    """A forest over ``columns`` of the feature lists ``x`` of all ``n_usual`` rows of ``usual``."""

    def count(forest: IsolationForest, first: int) -> np.ndarray:
        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = sum(forest.rows_at(_matrix(batch["x"], columns), first) for batch in batches)
            nodes = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.atleast_1d(found)[nodes])], ["node", "n"])

        counted = usual.select("x").mapInArrow(tally, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toArrow()
        held = np.zeros(len(forest.column) - first, int)
        held[counted["node"].to_numpy()] = counted["n"].to_numpy()
        return held

    return IsolationForest.grow(count, n_usual, low, high)


def score_column(forest: IsolationForest, columns: tuple[int, ...]) -> Column:
    """The forest's score of each feature list ``x``, up to the next step."""

    @F.arrow_udf(T.DoubleType())
    def scores(x: pa.Array) -> pa.Array:
        return pa.array(np.ceil(forest.score(_matrix(x, columns)) * SCORE_STEPS) / SCORE_STEPS)

    return scores(F.col("x"))


def rows_by_score(rows: DataFrame, columns: tuple[int, ...], forest: IsolationForest, earlier: list[tuple[tuple[int, ...], IsolationForest, float]]) -> DataFrame:
    """Good and bad rows at each ``score`` of the forest, without those that the ``earlier`` forests reject.

    All forests score a row in one step.  With a filter between them each would keep a Python
    process of its own for every task, and Spark holds on to the memory of all these."""
    passed = [score_column(other, used).alias(f"earlier{i}") for i, (used, other, _) in enumerate(earlier)]
    left = F.lit(True)
    for i, (_, _, threshold) in enumerate(earlier):
        left = left & (F.col(f"earlier{i}") <= threshold)
    scored = rows.select("good", score_column(forest, columns).alias("score"), *passed)
    return scored.groupBy("score").agg(F.count_if(left & F.col("good")).alias("good"), F.count_if(left & ~F.col("good")).alias("bad"))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def feature_column(statistics: pa.Array) -> pa.Array:
    """Features of statistics rows; null for texts that fail the base rules."""
    values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in statistics.flatten()])
    failed = base_failed(values[:, 0], values[:, 4])
    return pa.array([None if out else x for out, x in zip(failed, features(values))], pa.list_(pa.float64()))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and the feature list ``x`` of each labelled document.

    Every text becomes its features first, so that the join moves a few numbers a document and no texts."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    found = docs.select("doc_id", feature_column(statistics_column("text")).alias("x"))
    return found.join(known, "doc_id").select("good", "x")


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit on all labelled documents that pass the base rules."""
    labelled = labelled_features(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    rows = labelled.where(F.col("x").isNotNull())
    try:
        used = [i for columns, _ in GROUPS for i in columns]
        ends = [end(F.col("x")[i]).alias(f"{end.__name__}{i}") for i in used for end in (F.min, F.max)]
        about = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), *ends).first()
        if about["good"] < 2:
            return QualityRules()

        def grow(group: tuple[tuple[int, ...], float]) -> IsolationForest:
            columns, wider = group
            low, high = (np.array([about[f"{end}{i}"] for i in columns]) for end in ("min", "max"))
            return grow_forest(rows.where("good"), about["good"], columns, low - wider * (high - low), high + wider * (high - low))

        with ThreadPoolExecutor(len(GROUPS)) as pool:
            grown = list(pool.map(grow, GROUPS))
        forests = []
        for (columns, _), forest in zip(GROUPS, grown):
            counts = rows_by_score(rows, columns, forest, forests).toArrow()
            threshold = calibrated_threshold(*(counts[name].to_numpy() for name in ("score", "good", "bad")), about["bad"])
            forests.append((columns, forest, threshold))
        return QualityRules(tuple(forests))
    finally:
        labelled.unpersist()


VERDICT_TYPE = T.StructType(
    [
        T.StructField("statistics", T.ArrayType(T.LongType())),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("anomaly", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def verdict_column(rules: QualityRules, text: str = "text") -> Column:
    """Statistics, base verdict, anomaly score and final verdict of each text."""
    @F.arrow_udf(VERDICT_TYPE)
    def verdicts(texts: pa.Array) -> pa.Array:
        found = [text_statistics(t.as_py()) for t in texts]
        values = np.array([astuple(s) for s in found], np.int64).reshape(len(found), len(STATISTICS))
        failed = base_failed(values[:, 0], values[:, 4])
        anomaly = rules.scores(values)
        kept = ~failed & (anomaly <= 1)
        listed = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32), values.ravel())
        return pa.StructArray.from_arrays([listed, pa.array(failed), pa.array(anomaly), pa.array(kept)], VERDICT_TYPE.names)

    return verdicts(F.col(text))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", verdict_column(rules).alias("v"))
    statistics = [F.col("v.statistics")[i].alias(name) for i, name in enumerate(STATISTICS)]
    return judged.select("doc_id", *statistics, "v.base_failed", "v.kept", "v.anomaly")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject."""
    rules = fit_quality_rules(docs, labels)
    return docs.where(verdict_column(rules)["kept"])
