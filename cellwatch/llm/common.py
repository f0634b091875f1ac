"""Helpers shared by the text operators."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return: what ``bytes.split()`` separates by.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

HASH_SEED = 42

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of a schema such as ``doc_id long, text string``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, ARROW_TYPES[kind]) for values, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the ids that no model may learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))


def draw(key: str) -> Column:
    """A number from 0 to 1 for each ``key``, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 11) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose hashed ``key`` comes first: the same
    rows in every run, whatever the partitioning.

    Rows far beyond the limit are filtered out by their hash before the rest is
    sorted, so no task receives more as the table grows."""
    share = min(1.0, 1.5 * limit / max(rows.count(), 1))
    return rows.where(draw(key) <= share).orderBy(draw(key), F.col(key)).limit(limit)


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``width`` words joined by single spaces.

    Fewer words than ``width`` make one shingle of all of them; no words, none.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    width = min(width, len(words))
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[: len(words) - width])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[width - 1 :])
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(starts))
