"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from cellwatch.llm import hash_tree
from tests.llm.conftest import DOCUMENTS


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and, for each leaf, what stands left and right of its ancestors."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(rows, key=lambda r: r[0]):
        groups[source].append((doc_id, leaf(doc_id, source, lang, n_chars, text), text, lang, n_chars))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climb([row[1] for row in groups[s]]) for s in order}
    root, above = climb([below[s][0] for s in order])
    result = {}
    for source, upper in zip(order, above):
        for (doc_id, digest, text, lang, n_chars), lower in zip(groups[source], below[source][1]):
            path, folded = lower + upper, digest
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
                folded = leaf(doc_id, source, lang, n_chars, lowered)
            for left, right in path:
                folded = sha(left, folded, right)
            result[doc_id] = (digest, below[source][0], root, sha(*(x for step in path for x in step)), folded, folded == root)
    return result


@pytest.mark.parametrize("broadcast", [0, 2000])
@pytest.mark.parametrize("sizes", [{"a": 700, None: 17, "b": 1, "B": 16, "": 2, "é": 33}, {"a": 300}, {"a": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_match_plain_recursion(spark, folder, monkeypatch, sizes, broadcast):
    """A large source, single rows, a null and an empty source, one source alone, many sources."""
    monkeypatch.setattr(hash_tree, "BROADCAST_PATHS_LIMIT", broadcast)
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7919 % 100_003, [f"Text {i} Größe", None, "", "lower"][i % 4], None if i % 5 else "en", s, i) for i, s in enumerate(sources)]
    where = folder(documents=spark.createDataFrame([(*r, "clash") for r in rows], DOCUMENTS))
    got = hash_tree.prove_documents(spark, where).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_repeated_and_null_rows_and_no_rows(spark, folder, odd_docs, no_docs):
    repeated = odd_docs.union(odd_docs).union(odd_docs.selectExpr("null", "text", "null", "null", "null", "score"))
    got = hash_tree.prove_documents(spark, folder(documents=repeated)).collect()
    assert len(got) == repeated.count() and len({r["root"] for r in got}) == 1
    assert all(r["verified"] for r in got if r["doc_id"] is None)
    assert hash_tree.prove_rows(no_docs.selectExpr("*", "text AS digest"), "source", ["doc_id"]).count() == 0
