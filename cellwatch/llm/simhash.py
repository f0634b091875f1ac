"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A bit of a document's 64-bit fingerprint is set if it is set in over half of its
shingles' hashes.  To find all fingerprints within ``max_bits`` of each other,
every distinct fingerprint emits all variants within half that radius.  Two
fingerprints within the radius share a variant, so a shuffle on variants brings
them together, where their distance is verified.

Half of an odd radius is no whole number of bits.  Then the bits are cut into
thirds and each third is left out once: one of these views leaves out a differing
bit, and the rest differ by an even number at most.

Copies of a fingerprint are counted once before variants are made, so a text that
repeats a million times adds nothing.  Within one variant, links form a spanning
forest, not all pairs.

Defined cases: texts without words (null, empty, blank) have fingerprint zero
and link like any other; every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.llm.common import shingle_hashes
from cellwatch.operators.components import connected_components
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of the whole text, ASCII capitals lower-cased."""
    hashes = shingle_hashes((text or "").encode("utf-8", "surrogatepass").lower().split(), width)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: str = "text", width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, its bits read as a signed long."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, width) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return fingerprints(F.col(text))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def ball_masks(max_bits: int = MAX_BITS) -> Column:
    """What makes a fingerprint's variants within half of ``max_bits``: an array
    of (view, bits kept, bits flipped)."""
    cuts = [0, BITS // 3, 2 * BITS // 3, BITS]
    left_out = [sum(1 << b for b in range(i, j)) for i, j in zip(cuts, cuts[1:])] if max_bits % 2 else [0]
    masks = []
    for view, hidden in enumerate(left_out):
        flips, ball = [1 << b for b in range(BITS) if not hidden >> b & 1], {0}
        for _ in range(max_bits // 2):
            ball |= {mask ^ flip for mask in ball for flip in flips}
        masks += [(view, _signed(((1 << BITS) - 1) ^ hidden), _signed(mask)) for mask in sorted(ball)]
    return F.array(*[F.struct(F.lit(v).alias("view"), F.lit(k).cast("long").alias("keep"), F.lit(f).cast("long").alias("flip")) for v, k, f in masks])


def forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all ``members`` within reach of each other, one fewer
    than each group has members."""
    links, rest = [], members
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            near = np.bitwise_count((rest ^ front[-1]).view(np.uint64)) <= max_bits  # of a signed number it would count |x|
            start = front.pop()
            links += [(int(start), int(found)) for found in rest[near]]
            front += list(rest[near])
            rest = rest[~near]
    return links


def _verified_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key."""
    open_key, kept = np.empty(0, np.int64), np.empty(0, np.int64)  # the last key's rows, which may go on in the next batch

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        shared = ends - starts > 1
        links = {link for s, e in zip(starts[shared], ends[shared]) for link in forest(prints[s:e], max_bits)}
        ends_of = np.array(sorted(links), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends_of[:, 0]), pa.array(ends_of[:, 1])], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([open_key, batch.column("key").to_numpy()])
        prints = np.concatenate([kept, batch.column("fingerprint").to_numpy()])
        if not len(keys):
            continue
        last = np.searchsorted(keys, keys[-1])
        open_key, kept = keys[last:], prints[last:]
        if last:
            yield linked(keys[:last], prints[:last])
    if len(open_key):
        yield linked(open_key, kept)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``."""
    distinct = fingerprints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
    variants = distinct.select("fingerprint", F.explode(ball_masks(max_bits)).alias("m"))
    variant = F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip"))
    variants = variants.select("fingerprint", F.xxhash64("m.view", variant).alias("key"))
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = variants.repartition(parts, "key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: _verified_links(batches, max_bits), "a long, b long").distinct()


def first_of_groups(prints: DataFrame, row: Column, max_bits: int) -> DataFrame:
    """Each fingerprint and the smallest ``row`` of its near-duplicate group (first)."""
    roots = materialize(connected_components(near_links(prints, max_bits)), "simhash-groups")
    firsts = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    grouped = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    return materialize(grouped.join(smallest, "root").select("fingerprint", F.col("smallest").alias("first")), "simhash-groups")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document: doc_id, fingerprint (long) and
    component_id, the smallest doc_id that a chain of near duplicates reaches."""
    prints = materialize(docs.select("doc_id", simhash_column("text", width).alias("fingerprint")), "simhash")
    groups = first_of_groups(prints, F.col("doc_id"), max_bits).withColumnRenamed("first", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the one with the
    smallest doc_id, or any if none has an id.  Rows that repeat an id count singly."""
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "simhash-rows")
    prints = numbered.select("number", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    prints = materialize(prints.select("number", "doc_id", simhash_column("text", width).alias("fingerprint")), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number")  # nulls would come first
    firsts = first_of_groups(prints, order, max_bits).select("first.number").distinct()
    return numbered.join(firsts, "number", "left_semi").select("row.*")
