"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cellwatch.llm import decontamination
from cellwatch.llm.decontamination import PassageAutomaton, decontaminate, find_passages, mark_contaminated, split_words


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(words: list[str], items: dict, min_words: int) -> tuple[int, list[str]]:
    hit, met = set(), set()
    for item_id, text in items.items():
        item = plain_words(text)
        width = min(min_words, len(item))
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if item else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                met.add(str(item_id))
    return len(hit), sorted(met)


def texts(n: int, longest: int, letters: str, rng: random.Random) -> list[str]:
    """Invented texts of few different words, so that they share many runs."""
    return [" ".join(rng.choice(letters) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("seed", range(6))
def test_automaton_finds_every_window(seed):
    rng = random.Random(seed)
    items = dict(enumerate(texts(12, 14, "abc"[: 2 + seed % 2], rng)))
    pieces = [(str(i), min(4, len(t.split())), tuple(split_words(t.encode()))) for i, t in items.items() if t]
    automaton = PassageAutomaton(pieces)
    for text in texts(60, 40, "abcd", rng):
        spans, met = automaton.find(split_words(text.encode()))
        assert (sum(b - a + 1 for a, b in spans), sorted(met)) == plain_hits(text.split(), items, 4)


@pytest.mark.parametrize("block_words", [60, 10**6])
def test_documents_match_a_plain_search(spark, monkeypatch, block_words):
    """Long items in overlapping pieces, one or many blocks, nulls, repeated and missing ids."""
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    rng = random.Random(9)
    items = dict(enumerate([*texts(10, 40, "abcdefgh", rng), None, "", "Größe 5", "--", "a"]))
    docs = dict(enumerate([*texts(80, 200, "abcdefghxyz", rng), None, "", "so: GRöße, 5!", "größe-5 Größe/5", "\x00a\x7f"]))
    table = spark.createDataFrame([*items.items(), (0, items[0]), (None, "q r s")], "item_id long, text string")
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, items string")
    got = {r["doc_id"]: r["found"] for r in find_passages(rows, table, min_words=5, block_words=block_words).collect()}
    for i, text in docs.items():
        words = plain_words(text)
        assert got[i]["n_words"] == len(words)
        assert (sum(s["end"] - s["start"] + 1 for s in got[i]["spans"]), got[i]["items"]) == plain_hits(words, items, 5)


def test_job_and_removal(spark, folder, odd_docs, no_docs):
    passage = "The miller, watched it turn from morning -- until night; nobody came"
    benchmark = spark.createDataFrame([(7, passage), (10, passage + " again and again"), (3, "one two")], "item_id long, text string")
    got = {r["doc_id"]: r for r in mark_contaminated(spark, folder(documents=odd_docs, benchmark=benchmark)).collect()}
    assert (got[0]["n_words"], got[0]["n_hit"], got[0]["n_items"], got[0]["contaminated"]) == (20, 11, 2, True)
    assert got[0]["items_sha256"] == hashlib.sha256(b"10,7").hexdigest()
    assert got[5]["n_hit"] == 2 and got[2]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = {r["doc_id"]: r["text"] for r in decontaminate(odd_docs, benchmark, max_share=0.6).collect()}
    assert clean[0] == "The river ran past the old mill and  by." and 5 not in clean and clean[2] is None
    assert decontaminate(odd_docs, benchmark).columns == odd_docs.columns
    assert find_passages(no_docs, benchmark).count() == 0
    assert find_passages(odd_docs, benchmark.limit(0)).where("size(found.spans) > 0").count() == 0
