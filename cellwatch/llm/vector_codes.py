"""Compress vectors to short codes by product quantisation with exact search.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook.  Codebooks are refined in rounds: assign every part,
then move each entry to the mean of its parts.  Components are whole numbers, so
every round gives the same codebooks however the rows are partitioned.

Entries are searched through a GNAT (geometric near-neighbour access tree).  Its split
points store the range of distances to each child's entries, and a query's distances
to the split points rule out whole children.  Distances are rounded towards keeping a
child, only strictly farther ones go, and what is left is compared in whole numbers,
so the entry found is the nearest one, ties to the lower number.

Defined cases: vectors that are null or hold null, NaN or infinite components are left
out, and so are those whose length differs from the first one's or has no equal parts;
components beyond the range that sums of squares can hold are moved to its ends;
rows with equal ids count one by one; without vectors the codebooks are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # a component x becomes floor(SCALE * x)
SPLITS = 4  # split points of a tree node
MARGIN = 2.0**-50  # relative, several times the rounding error of a distance
BROADCAST_LABELS_LIMIT = 1_000_000


def squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


class NearestEntries:
    """A GNAT over the rows of ``entries`` (whole numbers); see the module's text."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        splits = [0]  # the lowest member, then always the one farthest from those chosen
        near = squared(entries[members], entries[members[0]])
        while len(splits) < min(SPLITS, len(members)) and near.max() > 0:
            splits.append(int(near.argmax()))
            near = np.minimum(near, squared(entries[members], entries[members[splits[-1]]]))
        self.splits = members[splits]
        far = np.stack([squared(entries[members], entries[s]) for s in self.splits])
        twins = near == 0  # a twin of a split point can't win against a lower number
        self.splits = np.array([members[row == 0].min() for row in far])
        self.children: list[NearestEntries | None] = []
        self.ranges = []  # of each child: least and greatest distance from every split point
        owner = far.argmin(axis=0)
        for child in range(len(self.splits)):
            own = ~twins & (owner == child)
            self.children.append(NearestEntries(entries, members[own]) if own.any() else None)
            distances = np.sqrt(far[:, own].astype(np.float64))
            self.ranges.append((distances.min(axis=1) * (1 - MARGIN), distances.max(axis=1) * (1 + MARGIN)) if own.any() else None)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each row of ``points``."""
        best = np.zeros(len(points), np.int64)
        distance = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), best, distance)
        return best, distance

    def _search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, distance: np.ndarray) -> None:
        here = points[rows]
        apart = np.stack([squared(here, self.entries[s]) for s in self.splits])
        for entry, d in zip(self.splits, apart):
            closer = (d < distance[rows]) | ((d == distance[rows]) & (entry < best[rows]))
            best[rows[closer]], distance[rows[closer]] = entry, d[closer]
        home = apart.argmin(axis=0)
        apart = np.sqrt(apart.astype(np.float64))
        for at_home in (True, False):  # the child around the nearest split point first: it narrows the search
            for number, child in enumerate(self.children):
                if child is None:
                    continue
                asked = (home == number) == at_home
                least, greatest = self.ranges[number]
                reach = np.sqrt(distance[rows[asked]].astype(np.float64)) * (1 + MARGIN)
                inner = apart[:, asked] * (1 - MARGIN) - reach <= greatest[:, None]
                outer = apart[:, asked] * (1 + MARGIN) + reach >= least[:, None]
                open_rows = rows[asked][(inner & outer).all(axis=0)]
                if len(open_rows):
                    child._search(points, open_rows, best, distance)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has the shape parts x entries x components of a part."""

    entries: np.ndarray

    @property
    def components(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all entries' components in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def searcher(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from whole-number vectors to codes and squared distances, by part."""
        trees = [NearestEntries(book) for book in self.entries]

        def search(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cut = np.split(vectors, len(trees), axis=1)
            found = [tree.nearest(np.ascontiguousarray(part)) for tree, part in zip(trees, cut)]
            return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

        return search

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes (rows of entry numbers) stand for."""
        parts = [book[codes[:, i]] for i, book in enumerate(self.entries)]
        return (np.concatenate(parts, axis=1) + 0.5) / SCALE


def whole_components(vectors: pa.Array, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete, and those as whole numbers."""
    limit = isqrt(2**62 // max(components, 1)) // 2  # squared distances of whole vectors fit 63 bits
    complete = pc.fill_null(pc.equal(pc.list_value_length(vectors), components), False).to_numpy(zero_copy_only=False).copy()
    flat = vectors.filter(pa.array(complete)).flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    values = flat.astype(np.float64).reshape(-1, components)
    finite = np.isfinite(values).all(axis=1)
    complete[np.flatnonzero(complete)[~finite]] = False
    return complete, np.clip(np.floor(values[finite] * SCALE), -limit, limit).astype(np.int64)


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> Codebooks:
    """Codebooks of the parts of the complete vectors with the lowest ids."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    size = F.size("embedding")
    complete = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~broken & (size > 0) & (size % parts == 0))
    order = F.asc_nulls_last("vec_id"), F.col("embedding")
    first = complete.orderBy(*order).limit(entries).collect()
    components = len(first[0]["embedding"]) if first else 0
    if any(len(r["embedding"]) != components for r in first):
        first = complete.where(size == components).orderBy(*order).limit(entries).collect()
    if not first:
        return Codebooks(np.empty((parts, 0, 0), np.int64))
    _, whole = whole_components(pa.array([r["embedding"] for r in first]), components)
    return Codebooks(whole.reshape(len(first), parts, -1).transpose(1, 0, 2))


def refine(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry moves to the mean of the parts assigned to it."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = books.searcher()
        totals = np.zeros((parts, entries, width + 1), np.int64)  # sums of components, then the count
        for batch in batches:
            _, whole = whole_components(batch.column(0), books.components)
            codes, _ = search(whole)
            counted = np.concatenate([whole.reshape(len(whole), parts, width), np.ones((len(whole), parts, 1), np.int64)], axis=2)
            for part in range(parts):
                np.add.at(totals[part], codes[:, part], counted[:, part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    sums = vectors.select("embedding").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():  # one row for each component of the codebooks
        totals[row["cell"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, embedding), learned from all of them."""
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if books.components else 0):
        books = refine(vectors, books)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The complete ``vectors`` with ``code`` (two hex digits for each part) and ``error``
    (squared distance to what the code stands for) in place of ``embedding``."""
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    fields = [*vectors.select(*kept).schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]

    def write_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not books.components:
            return
        search = books.searcher()
        for batch in batches:
            complete, whole = whole_components(batch.column("embedding"), books.components)
            codes, errors = search(whole)
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            others = [batch.column(c).filter(pa.array(complete)) for c in kept]
            yield pa.RecordBatch.from_arrays([*others, pa.array(digits, pa.string()), pa.array(errors.sum(axis=1))], [*kept, "code", "error"])

    return vectors.select(*kept, "embedding").mapInArrow(write_codes, T.StructType(fields))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors)
    coded = materialize(encode(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    if labels.count() <= BROADCAST_LABELS_LIMIT:
        labels = F.broadcast(labels)
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
