"""Byte-level BPE encoding and decoding in linear time.

The vocabulary's byte strings, read as Latin-1, form one Aho-Corasick automaton
that finds every token in a piece of text.  The encoder takes the longest token
at each position and steps back to shorter ones until each two neighbours are
compatible, that is, until merging by rank would keep them apart.  A prefix has
exactly one encoding of this kind, so a position that failed once is never tried
again.  The result equals merging pairs by rank, step by step.

Defined cases: a null text counts as empty and an empty text has no tokens.
Every byte must be a token of its own, else loading the vocabulary fails.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split before merging: English contractions, letters, digits,
# other marks, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_PIECES = 125_000  # encoded pieces in each of the two sets a process remembers (about 65 MB in all)
KEPT_PAIRS = 250_000


class PieceCodes(dict):
    """Token ids of pieces already seen; others are encoded when asked for.

    A full set becomes the older one, from which pieces still in use come back."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        codes = self[piece] = self.older.get(piece) or self.encoder.encode_piece(piece.encode("utf-8", "surrogatepass"))
        return codes


class BytePairEncoder:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for the bytes {missing[:5]}")
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.end = max(self.token) + 1
        self.label = {rank: str(rank) for rank in self.token}
        self.size = [len(self.token.get(rank, b"")) for rank in range(self.end)]
        self.shorter: dict[int, int] = {}  # for each token, the longest token that it starts with
        for token, rank in ranks.items():
            starts = (token[:end] for end in range(len(token) - 1, 0, -1))
            if (start := next((s for s in starts if s in ranks), None)) is not None:
                self.shorter[rank] = ranks[start]
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = PieceCodes(self)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split_into: dict[int, list[int]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """Plain BPE: merge the adjacent pair of lowest rank until none, or only
        ``until`` parts, are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            ranked = [(self.ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = min((r for r in ranked if r[0] is not None), default=None)
            if best is None:
                break
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, rank: int) -> list[int]:
        """The two tokens whose merge forms this one."""
        if rank not in self.split_into:
            self.split_into[rank] = self.merge(self.token[rank], until=2)
        return self.split_into[rank]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves these two tokens side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.seam_holds(left, right)
        return known

    def seam_holds(self, left: int, right: int) -> bool:
        """Take the merges beside the seam back, latest first.  Each time, the two
        tokens that then met must not have merged before what was taken back; of
        equal ranks the one further left merges first."""
        token, size = self.token, self.size
        next_merge = self.end
        while True:
            if self.ranks.get(token[left] + token[right], next_merge) < next_merge:
                return False
            if size[left] > 1 and (left > right or size[right] == 1):
                next_merge, left = left, self.halves(left)[1]
            elif size[right] > 1:
                next_merge, right = right + 1, self.halves(right)[0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        size, shorter, pairs = self.size, self.shorter, self.pairs
        longest = [0] * len(piece)  # the longest token that starts at each byte
        for last, rank in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - size[rank]] = rank
        failed: set[int] = set()
        path: list[int] = []
        at = 0
        while at < len(piece):
            rank = longest[at]
            while at + size[rank] in failed or (path and not (pairs.get((path[-1], rank)) or self.compatible(path[-1], rank))):
                while rank not in shorter:
                    failed.add(at)
                    rank = path.pop()
                    at -= size[rank]
                rank = shorter[rank]
            path.append(rank)
            at += size[rank]
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def rank_file(path: str | None = None) -> str:
    """``path``, or the vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def load_encoder(rank_lines: bytes) -> BytePairEncoder:
    """The encoder for lines of base64 token and rank; one for each process."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def id_lists(texts: Iterable[str | None], encoder: BytePairEncoder) -> pa.ListArray:
    """Token ids of each text.  All ids go to one buffer of 4 bytes each, a text at a time:
    a batch of long texts has millions of them."""
    ids, ends = array("i"), array("i", [0])
    for text in texts:
        ids.extend(encoder.encode(text or ""))
        ends.append(len(ids))
    return pa.ListArray.from_arrays(np.frombuffer(ends, np.int32), np.frombuffer(ids, np.int32))


def encode_texts(docs: DataFrame, path: str | None = None, text: str = "text") -> Column:
    """A column with the token ids (array of int) of each text of ``docs``."""
    with open(rank_file(path), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, about 1 MB

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists((t.as_py() for t in texts), load_encoder(ranks.value))

    return ids(F.col(text))


def decode_ids(docs: DataFrame, path: str | None = None, ids: str = "token_ids") -> Column:
    """A column with the bytes of each list of token ids; null stays null."""
    with open(rank_file(path), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.BinaryType())
    def data(lists: pa.Array) -> pa.Array:
        decode = load_encoder(ranks.value).decode
        return pa.array([None if x is None else decode(x) for x in lists.to_pylist()], pa.binary())

    return data(F.col(ids))


DIGEST_TYPE = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the
    ids and of the decoded bytes, to compare tokenizer versions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with open(rank_file(path), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(DIGEST_TYPE)
    def digests(texts: pa.Array) -> pa.Array:
        coder = load_encoder(ranks.value)
        rows = []
        for text in texts:
            ids = coder.encode(text.as_py() or "")
            listed = " ".join(map(coder.label.__getitem__, ids)).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))], DIGEST_TYPE.names)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def tokenize_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in ``token_ids`` (replaced if it
    exists)."""
    return docs.withColumn("token_ids", encode_texts(docs, path))
