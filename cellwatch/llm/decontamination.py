"""Remove benchmark passages from training text, found by a suffix automaton.

The benchmark's items, as normalised words, form one generalised suffix automaton:
it knows every run of words that occurs in any item.  A training text is streamed
through it once; at each word the automaton holds the longest run, ending there, that
an item contains too.  Where that run reaches the limit - ``min_words`` words, or the
share ``coverage`` of a shorter item - its words are a hit.  Time is linear in the
text, whatever the number of items.

Items are cut into overlapping pieces and matched in blocks of bounded size, so a
benchmark of any size fits: each block is one more pass over the texts.

Defined cases: a null text has no words; an item without words is never found; an item
without an id marks words but is not listed; repeated ids are listed once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from math import ceil, inf
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

MIN_WORDS = 10
COVERAGE = 1.0
PIECE_WORDS = 5_000
BLOCK_WORDS = 200_000  # item words in one automaton, about 120 MB

# Words are ASCII letters (lower-cased), digits and all characters beyond ASCII.
KEPT = (ascii_lowercase + digits).encode() + bytes(range(128, 256))
NORMALISED = bytes(b if b in KEPT else b | 32 if b in ascii_uppercase.encode() else 32 for b in range(256))

FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMALISED).split()


class PassageAutomaton:
    """A suffix automaton of several word sequences, with the runs that count as found.

    State 0 is the empty run.  Each state stands for runs that end at the same places;
    ``longest`` is the length of the longest, ``link`` leads to the next shorter ones.
    """

    def __init__(self, pieces: Iterable[tuple[str | None, int, tuple[bytes, ...]]]):
        """``pieces`` has (item, words of a run that count, the piece's words)."""
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        pieces = list(pieces)
        for _, _, words in pieces:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.marks: dict[int, dict[int, set]] = {}  # state: {length of a run: items it occurs in}
        for item, width, words in pieces:
            self._mark(item, width, words)
        self.shortest = [inf] * len(self.step)  # length of the shortest marked run that ends like this state
        self.marked = [0] * len(self.step)  # the nearest marked state, itself or by links
        for state in sorted(range(1, len(self.step)), key=self.longest.__getitem__):
            own = min(self.marks.get(state, ()), default=inf)
            self.shortest[state] = min(own, self.shortest[self.link[state]])
            self.marked[state] = state if state in self.marks else self.marked[self.link[state]]

    def _add(self, step: dict, link: int, longest: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def _split(self, start: int, word: bytes, state: int) -> int:
        """Give the runs of ``state`` that reach it from ``start`` a state of their own."""
        length = self.longest[start] + 1
        if self.longest[state] == length:
            return state
        part = self._add(dict(self.step[state]), self.link[state], length)
        self.link[state] = part
        while start >= 0 and self.step[start].get(word) == state:
            self.step[start][word] = part
            start = self.link[start]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._add({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def _mark(self, item: str | None, width: int, words: tuple[bytes, ...]) -> None:
        state = 0
        for i, word in enumerate(words, 1):
            state = self.step[state][word]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if i >= width:
                self.marks.setdefault(state, {}).setdefault(width, set()).add(item)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans (first and last word, merged) of marked runs in ``words``, and their items."""
        step, link, longest, shortest = self.step, self.link, self.longest, self.shortest
        spans: list[tuple[int, int]] = []
        met = set()
        state = length = 0
        for i, word in enumerate(words):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                length = longest[state]
                following = step[state].get(word)
            if following is None:
                continue
            state = following
            length += 1
            if length < shortest[state]:
                continue
            start, at = i, self.marked[state]
            while at:
                for width in self.marks[at]:
                    if width <= length:
                        start = min(start, i - width + 1)
                        met.add((at, width))
                at = self.marked[link[at]]
            while spans and spans[-1][1] >= start - 1:
                start = min(start, spans.pop()[0])
            spans.append((start, i))
        return spans, set().union(*(self.marks[at][width] for at, width in met))


@lru_cache(maxsize=1)
def load_automaton(pieces: tuple) -> PassageAutomaton:
    return PassageAutomaton(pieces)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _finder(pieces: tuple):
    """A column function: (text, what earlier blocks found) to what is found now."""

    def find(text: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton = load_automaton(pieces)
        found = []
        for content, before in zip(text.cast(pa.binary()).to_pylist(), earlier.to_pylist()):
            words = split_words(content)
            spans, items = automaton.find(words)
            if before:
                spans = merge_spans([*spans, *((s["start"], s["end"]) for s in before["spans"])])
                items |= set(before["items"])
            listed = sorted(item for item in items if item is not None)
            found.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": listed})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(find, T.StructType.fromDDL(FOUND))


def item_pieces(items: DataFrame, min_words: int = MIN_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """(item, width, words): the items cut into pieces that overlap, so that every run
    of ``width`` words lies whole in one of them."""

    def cut(text: pa.Array) -> pa.Array:
        result = []
        for content in text.cast(pa.binary()).to_pylist():
            words = split_words(content)
            width = max(1, min(min_words, ceil(coverage * len(words))))
            starts = range(0, max(1, len(words) - width + 1), PIECE_WORDS) if words else ()
            result.append([{"width": width, "words": words[i : i + PIECE_WORDS + width - 1]} for i in starts])
        return pa.array(result, pa.list_(pa.struct([("width", pa.int64()), ("words", pa.list_(pa.binary()))])))

    pieces = F.arrow_udf(cut, T.ArrayType(T.StructType.fromDDL("width long, words array<binary>")))
    return items.select(F.col("item_id").cast("string").alias("item"), F.explode(pieces("text")).alias("piece")).select("item", "piece.*")


def find_passages(docs: DataFrame, items: DataFrame, min_words: int = MIN_WORDS, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``found``: its number of words, the ``spans`` of words that the
    benchmark ``items`` (item_id, text) contain too, and those items' ids."""
    pieces = materialize(item_pieces(items, min_words, coverage), "benchmark-pieces")
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = ceil(total / block_words) or 1
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    docs = docs.withColumn("found", F.lit(None).cast(T.StructType.fromDDL(FOUND)))
    for i in range(blocks):
        rows = pieces.where(block == i).collect()  # a block's share of the items: bounded
        known = tuple((r["item"], r["width"], tuple(map(bytes, r["words"]))) for r in rows)
        docs = docs.withColumn("found", _finder(known)("text", "found"))
        if blocks > 1:
            docs = materialize(docs, "benchmark-found")  # one automaton in memory at a time
    return docs


@F.arrow_udf(T.StringType())
def cut_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans of words; what stands between words of a span goes too."""
    result = []
    for content, cuts in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        if content is None or not cuts:
            result.append(content)
            continue
        places = [m.span() for m in re.finditer(rb"[^ ]+", content.translate(NORMALISED))]
        kept, end = [], 0
        for cut in cuts:
            kept.append(content[end : places[cut["start"]][0]])
            end = places[cut["end"]][1]
        result.append(b"".join([*kept, content[end:]]))
    return pa.array(result, pa.binary()).cast(pa.string())


def decontaminate(docs: DataFrame, items: DataFrame, max_share: float = 0.5, **limits) -> DataFrame:
    """``docs`` without benchmark passages.  A document goes whole if they make up more
    than ``max_share`` of its words."""
    found = find_passages(docs, items, **limits)
    kept = found.where(hit_words(F.col("found.spans")) <= max_share * F.col("found.n_words"))
    return kept.withColumn("text", cut_spans("text", "found.spans")).select(*docs.columns)


def hit_words(spans):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"] + 1)


def mark_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items too, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "found.*")
    n_hit = hit_words(F.col("spans"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (n_hit > 0).alias("contaminated"))
