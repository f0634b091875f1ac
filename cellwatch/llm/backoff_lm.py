"""Language-model scores by stupid backoff, computed with joins.

Word and word-pair counts over all documents make the model.  A word scores
c(previous, word) / c(previous) if that pair occurs at least ``MIN_PAIR_COUNT``
times, else ``BACKOFF`` times its own share of all words.  A document's score is
the mean logarithm over its words: low for text unlike the rest.

All words and pairs are counted into tables dealt out by hash, and the documents'
words and pairs are joined to them.  The most frequent ones, a bounded number, are
looked up in a broadcast copy instead: this spares most of the join and keeps it even,
and changes no score.  Other words go by a 63-bit hash.

A document first gets the score it has if every word backs off; each known pair
then adds what it gains.

Defined cases: words are lower-cased in ASCII; a text without words has n_words 0
and a null score; rows that share a doc_id count as parts of one document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.common import HASH_SEED
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

FREQUENT_WORDS = 200_000  # looked up without a join, at most
FREQUENT_PAIRS = 1_000_000
TEXTS_AT_ONCE = 1000
MIN_PAIR_COUNT = 2
BACKOFF = 0.4


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text"):
            counts.update(_words(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n, its occurrences in all texts."""
    return docs.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordCodes(dict):
    """Numbers of the frequent words, from 1; all others get a negative hash."""

    def __missing__(self, word: bytes) -> int:
        return -1 - (xxhash.xxh64_intdigest(word, HASH_SEED) >> 1)


@dataclass
class FrequentTerms:
    """What frequent words and pairs add to a score."""

    codes: WordCodes
    logs: np.ndarray  # by word number; 0 at 0
    pairs: np.ndarray  # sorted, then one number above all pairs
    gains: np.ndarray

    def pair_places(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is a frequent one, and its place in ``gains``."""
        pairs = np.where((a > 0) & (b > 0), a * len(self.logs) + b, 0)
        places = np.searchsorted(self.pairs, pairs)
        return self.pairs[places] == pairs, places


def _coded(batches: Iterator[pa.RecordBatch], codes: WordCodes) -> Iterator[tuple]:
    """Some rows at a time: the rows, their numbers of words, all words' codes,
    and the places of the words that another one follows in the same text."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            texts = []
            for text in rows.column("text"):
                words = _words(text.as_py())
                texts.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
            lengths = np.array([len(t) for t in texts], np.int64)
            followed = np.ones(lengths.sum(), bool)
            followed[np.cumsum(lengths)[lengths > 0] - 1] = False
            yield rows, lengths, np.concatenate(texts), np.flatnonzero(followed)


def _code_words(batches: Iterator[pa.RecordBatch], codes: WordCodes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = [codes[word] for word in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), batch.column("n")], ["code", "n"])


def _adjacent(batches: Iterator[pa.RecordBatch], codes: WordCodes) -> Iterator[pa.RecordBatch]:
    for _, _, words, at in _coded(batches, codes):
        yield pa.RecordBatch.from_arrays([pa.array(words[at]), pa.array(words[at + 1])], ["a", "b"])


# A text's sums travel among its words and pairs, as rows with a number no word has as ``a``
# and the sum as ``b``: word count, score in units of 1/SUM_UNITS, known pairs.
SUMS = 1 << 40
SUM_UNITS = 1 << 24


def _terms(batches: Iterator[pa.RecordBatch], terms: FrequentTerms) -> Iterator[pa.RecordBatch]:
    """The words (a, with b 0) and pairs (a, b) of each text that are not frequent, and
    three rows with its sums: what frequent words and pairs add to its score."""
    for rows, lengths, words, at in _coded(batches, terms.codes):
        n = len(lengths)
        text = np.repeat(np.arange(n), lengths)
        known, places = terms.pair_places(words[at], words[at + 1])
        base = np.bincount(text, terms.logs[np.maximum(words, 0)], n) + np.maximum(lengths - 1, 0) * np.log(BACKOFF)
        base += np.bincount(text[at[known]], terms.gains[places[known]], n)
        pairs = np.bincount(text[at[known]], minlength=n)
        alone, others = np.flatnonzero(words < 0), at[~known]
        first = np.r_[SUMS + np.arange(3 * n), words[alone], words[others]]  # spread over many keys
        second = np.r_[np.c_[lengths, np.rint(base * SUM_UNITS).astype(np.int64), pairs].ravel(), np.zeros(len(alone), np.int64), words[others + 1]]
        ids = rows.column("doc_id").take(pa.array(np.r_[np.repeat(np.arange(n), 3), text[alone], text[others]]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(first), pa.array(second)], ["doc_id", "a", "b"])


def frequent_words(counts: DataFrame, size: int) -> DataFrame:
    """The most frequent words or pairs, ``size`` at most.

    The cut is a count, found from how many words have each count, so nothing is
    sorted but the few distinct counts; those tied below the cut stay out."""
    ranked = counts.groupBy(F.col("n").alias("count")).agg(F.count("*").alias("words"))
    reach = F.sum("words").over(Window.orderBy(F.desc("count")))
    cut = ranked.withColumn("reach", reach).where(F.col("reach") <= size).agg(F.min("count")).first()[0]
    return counts.where(F.col("n") >= cut) if cut else counts.limit(0)


def score_texts(docs: DataFrame, words_at_hand: int = FREQUENT_WORDS, pairs_at_hand: int = FREQUENT_PAIRS, min_pair_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """doc_id, n_words, score and known_pairs of each document.

    ``words_at_hand`` and ``pairs_at_hand`` bound what is broadcast."""
    spark = docs.sparkSession
    counts = materialize(word_counts(docs), "word-counts")
    total = float(counts.agg(F.sum("n")).first()[0] or 1)
    top = frequent_words(counts, words_at_hand).select("word", "n").toArrow()  # bounded by words_at_hand
    codes = WordCodes(zip(top["word"].to_pylist(), range(1, len(top) + 1)))
    logs = np.r_[0.0, np.log(top["n"].to_numpy() / total)]
    coder = spark.sparkContext.broadcast(codes)

    coded = counts.mapInArrow(lambda batches: _code_words(batches, coder.value), "code long, n long").where("code < 0")
    rare = materialize(coded.groupBy("code").agg(F.log(F.sum("n") / total).alias("log")), "rare-words")
    common = spark.createDataFrame(pa.table({"code": np.arange(1, len(logs)), "log": logs[1:]}))
    pairs = docs.select("text").mapInArrow(lambda batches: _adjacent(batches, coder.value), "a long, b long")
    pairs = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_pair_count), "word-pairs")

    top = frequent_words(pairs.where("a > 0 AND b > 0"), pairs_at_hand).toArrow()  # bounded by pairs_at_hand
    a, b, n = (top[name].to_numpy() for name in ("a", "b", "n"))
    order = np.argsort(a * len(logs) + b)
    gains = np.log(n / total) - logs[a] - logs[b] - np.log(BACKOFF)
    terms = FrequentTerms(codes, logs, np.r_[(a * len(logs) + b)[order], np.iinfo(np.int64).max], np.r_[gains[order], 0.0])
    shared = spark.sparkContext.broadcast(terms)

    def without(table: DataFrame, side: str) -> DataFrame:
        """Takes the word's own share off the gain; only rare words need a shuffle."""
        near = table.where(F.col(side) > 0).join(F.broadcast(common.withColumnRenamed("code", side)), side)  # one row for each frequent word
        far = table.where(F.col(side) < 0).join(rare.withColumnRenamed("code", side), side)
        return near.unionByName(far).select("a", "b", (F.col("gain") - F.col("log")).alias("gain"))

    gained = pairs.select("a", "b", (F.log(F.col("n") / total) - float(np.log(BACKOFF))).alias("gain"))
    table = without(without(gained, "a"), "b").union(rare.select("code", F.lit(0).cast("long"), "log"))
    parts = docs.select("doc_id", "text").mapInArrow(lambda batches: _terms(batches, shared.value), "doc_id long, a long, b long")
    added = parts.join(table, ["a", "b"], "left").where(f"gain IS NOT NULL OR a >= {SUMS}")
    kind = F.when(F.col("a") >= SUMS, (F.col("a") - SUMS) % 3)
    n_words, base, pairs = (F.coalesce(F.sum(F.when(kind == i, F.col("b"))), F.lit(0)) for i in range(3))
    total = base / SUM_UNITS + F.coalesce(F.sum("gain"), F.lit(0.0))
    found = F.count_if(F.col("gain").isNotNull() & (F.col("b") != 0))
    scored = added.groupBy("doc_id").agg(n_words.alias("n_words"), total.alias("total"), (pairs + found).alias("known_pairs"))
    return scored.select("doc_id", "n_words", F.try_divide("total", "n_words").alias("score"), "known_pairs")


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language-model score."""
    return score_texts(read_table(spark, data_dir, "documents"))
