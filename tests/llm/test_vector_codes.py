"""Vector codes against a plain version, and the tree against comparing all entries."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from cellwatch.llm import vector_codes
from cellwatch.llm.vector_codes import Codebooks, NearestEntries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


@pytest.mark.parametrize("entries", [1, 2, 5, 16, 300])
@pytest.mark.parametrize("spread", [2, 50, 2**27])
def test_tree_finds_the_nearest_entry(entries, spread):
    """Few different values give many ties and equal entries; large ones test the rounding."""
    rng = np.random.default_rng(entries)
    book = rng.integers(-spread, spread, (entries, 3))
    points = np.concatenate([rng.integers(-spread, spread, (2000, 3)), book, book + 1])
    number, distance = NearestEntries(book).nearest(points)
    apart = ((points[:, None] - book) ** 2).sum(axis=2)
    assert np.array_equal(number, apart.argmin(axis=1)) and np.array_equal(distance, apart.min(axis=1))


def plain_codes(rows: list[tuple]) -> dict:
    """The same codes by loops over whole numbers."""
    kept = sorted((i, v, label) for i, v, label, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, _ in kept}
    width = len(kept[0][1]) // 8
    cut = {i: [v[p * width : (p + 1) * width] for p in range(8)] for i, v in whole.items()}
    books = [[cut[i][p] for i, _, _ in kept[:16]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for parts in cut.values():
                groups.setdefault(assign(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [assign(part, book) for part, book in zip(parts, books)] for i, parts in cut.items()}
    labels = Counter()
    for i, _, label in kept:
        labels[label] += sum(d for d, _ in found[i])
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), labels[label], digest) for i, _, label in kept}


@pytest.mark.parametrize("n", [5, 300])
def test_codes_match_plain_loops(spark, folder, n):
    rng = np.random.default_rng(n)
    rows = [(i * 31 % 1009, [float(x) for x in rng.normal(size=16).astype(np.float32)], [None, 1, 2][i % 3], "clash") for i in range(n)]
    rows += [(2000 + i, rows[0][1], 7, "copy") for i in range(100)]
    rows += [(-1, None, 1, ""), (-2, [0.5] * 15 + [None], 1, ""), (-3, [float("nan")] * 16, 1, ""), (-4, [float("inf")] * 16, None, "")]
    got = vector_codes.compress_embeddings(spark, folder(embeddings=spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == plain_codes(rows) and len(got) == n + 100


def test_odd_vectors(spark, folder):
    """Other lengths are left out, huge components and missing ids are not."""
    rows = [(1, [1.0] * 16, 1, ""), (2, [1.0] * 8, 1, ""), (0, [], 1, ""), (3, [3e38] * 16, 1, ""), (4, [-3e38] * 16, None, ""), (None, [0.0] * 16, 1, ""), (1, [1.0] * 16, 1, "")]
    where = folder(embeddings=spark.createDataFrame(rows, SCHEMA))
    got = vector_codes.compress_embeddings(spark, where).collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 1, 1, 3, 4] and all(r["error"] == 0 for r in got)


def test_no_vectors_and_decoding(spark, folder):
    assert vector_codes.compress_embeddings(spark, folder(embeddings=spark.createDataFrame([], SCHEMA))).count() == 0
    books = Codebooks(np.arange(12).reshape(2, 3, 2) * vector_codes.SCALE)
    codes, errors = books.searcher()(np.array([[2, 3, 10, 11]]) * vector_codes.SCALE)
    assert codes.tolist() == [[1, 2]] and not errors.any()
    assert np.allclose(books.decode(codes), [[2, 3, 10, 11]], atol=1 / vector_codes.SCALE)
