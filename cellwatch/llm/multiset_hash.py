"""Document fingerprints that can be updated: a homomorphic multiset hash.

A text is the multiset of its paragraphs (lines).  Every paragraph hashes to a
wide vector and a document's fingerprint is the sum of its paragraphs' vectors
modulo powers of two, so

* the order of the paragraphs does not matter,
* a paragraph is inserted or deleted by adding or subtracting its vector,
* fingerprints of parts add up to the fingerprint of the whole.

The vector has two sections.  ``IDENTITY_LANES`` lanes of 16 bits hold a BLAKE2b
digest of the paragraph: equal sums mean equal multisets.  ``LIKENESS_LANES`` lanes
hold a signed count sketch of the paragraph's three-word shingles: the inner product
of two documents' sketches estimates how many shingles they share.  They have 32 bits,
since one shingle can occur more than 32,767 times in a long text.

Defined cases: a null text counts as empty; an empty text is one empty
paragraph; two texts without any word have likeness 1, one of them 0.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.llm.common import record_batch, shingle_hashes
from cellwatch.sources.tables import read_table

IDENTITY_LANES = 32
LIKENESS_LANES = 224
SHINGLE_WORDS = 3


def fingerprint(text: str | None) -> np.ndarray:
    """The sum of the paragraphs' vectors.

    All lanes are kept as 32-bit numbers; :func:`pack` cuts the first ones to 16 bits."""
    paragraphs = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=2 * IDENTITY_LANES).digest() for p in paragraphs)
    identity = np.frombuffer(digests, "<u2").reshape(-1, IDENTITY_LANES).sum(axis=0, dtype=np.int64)
    hashes = np.concatenate([shingle_hashes(p.split(), SHINGLE_WORDS) for p in paragraphs])
    lanes = (hashes % np.uint64(LIKENESS_LANES)).astype(np.int64)
    signs = 1 - 2 * (hashes >> np.uint64(63)).astype(np.int64)
    likeness = np.bincount(lanes, weights=signs, minlength=LIKENESS_LANES).astype(np.int64)
    return np.concatenate([identity & 0xFFFF, likeness]).astype(np.uint32)


def pack(vector: np.ndarray) -> str:
    identity, likeness = vector[:IDENTITY_LANES].astype("<u2"), vector[IDENTITY_LANES:].astype("<u4")
    return base64.b64encode(identity.tobytes() + likeness.tobytes()).decode()


def unpack(packed: str) -> np.ndarray:
    data = base64.b64decode(packed)
    identity, likeness = np.frombuffer(data[: 2 * IDENTITY_LANES], "<u2"), np.frombuffer(data[2 * IDENTITY_LANES :], "<u4")
    return np.concatenate([identity, likeness]).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles of two documents, 0 (none) to 1 (all), estimated."""
    if np.array_equal(a, b):
        return 1.0
    x = a[IDENTITY_LANES:].astype(np.int32).astype(np.float64)
    y = b[IDENTITY_LANES:].astype(np.int32).astype(np.float64)
    size = x @ x + y @ y
    return 1.0 if size == 0 else float(min(1.0, max(0.0, 2 * (x @ y) / size)))


@F.arrow_udf(T.StringType())
def fingerprint_column(text: pa.Array) -> pa.Array:
    """Fingerprint of each text."""
    return pa.array([pack(fingerprint(t)) for t in text.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def insert_paragraphs(current: pa.Array, added: pa.Array) -> pa.Array:
    """Fingerprints after the lines of ``added`` join each document."""
    pairs = zip(current.to_pylist(), added.to_pylist())
    return pa.array([pack(unpack(c) + fingerprint(t)) for c, t in pairs], pa.string())


@F.arrow_udf(T.StringType())
def delete_paragraphs(current: pa.Array, removed: pa.Array) -> pa.Array:
    """Fingerprints after the lines of ``removed`` leave each document."""
    pairs = zip(current.to_pylist(), removed.to_pylist())
    return pa.array([pack(unpack(c) - fingerprint(t)) for c, t in pairs], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness_column(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns."""
    return pa.array([likeness(unpack(x), unpack(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def beside_successor(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt into ranges of ids, each sorted by
    descending doc_id and ending with a copy of the document that follows it.

    ``own`` is false for those copies.  After the lowest id comes the highest.
    Texts are shuffled once.  A range's follower is found from one id per range.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="position", outputCol="slot")

    def placed(rows: DataFrame) -> DataFrame:
        position = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308))
        return bucketizer.transform(rows.withColumn("position", position)).withColumn("slot", F.col("slot").cast("int"))

    tops = placed(docs.select("doc_id")).groupBy("slot").agg(F.max("doc_id").alias("top")).orderBy("slot").collect()
    routes = [(tops[i - 1]["top"], tops[i]["slot"]) for i in range(len(tops))]
    followers = spark.createDataFrame(routes, "top long, slot int")  # one row for each range
    own = placed(docs).select("slot", F.lit(True).alias("own"), "doc_id", "text")
    copies = docs.join(F.broadcast(followers), F.col("doc_id").eqNullSafe(F.col("top"))).select("slot", F.lit(False).alias("own"), "doc_id", "text")
    dealt = own.union(copies).repartitionById(len(splits) - 1, "slot")
    return dealt.sortWithinPartitions("slot", F.desc("own"), F.desc_nulls_last("doc_id"), "text")


EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # the document that still waits for the next one
    for batch in batches:
        out = []
        for own, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("own", "doc_id", "text"))):
            if not own and last is None:
                continue
            text = text or ""
            vector = fingerprint(text)
            if last is not None:
                last_id, last_text, last_vector = last
                cut = len(last_text) // 3
                edited = last_text[: len(last_text) - cut] + text[:cut]
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                near = likeness(last_vector, changed), likeness(last_vector, vector)
                out.append((last_id, len(last_text), digest, pack(last_vector), pack(changed), *near))
            last = (doc_id, text, vector) if own else None
        yield record_batch(out, EDITED_SCHEMA)


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, whose last
    third comes from the document with the next lower id, to see how far an
    edit moves a fingerprint."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return beside_successor(docs).mapInArrow(_compare_with_edits, EDITED_SCHEMA)
