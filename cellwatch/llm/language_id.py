"""Language identification with averaged subword embeddings.

Runs of two and three letters hash to buckets, each with a small embedding.  A
text's embeddings are averaged and a linear softmax picks the language.  Both
are trained by stochastic gradient descent in numpy on a bounded sample of the
documents whose language is known.  Documents kept apart set the confidence
below which a prediction should not be trusted (``accepted`` is then false).

Defined cases: a text that is null or has no letter is ``und`` with score 0, and
so is every text if nothing could be learned; every input row gives one output
row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.llm.common import draw, held_out
from cellwatch.sources.tables import read_table

BUCKET_BITS = 14
DIMENSIONS = 16
FIT_ROWS_PER_LANGUAGE = 1_500
EPOCHS = 8
LEARNING_RATE = 0.5
MIN_PRECISION = 0.995  # of the accepted predictions, on documents kept apart
CHUNK = 1 << 20  # letters hashed at once
UNKNOWN = "und"
SEED = 42


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's letter runs occur in the whole text."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    shift = np.uint32(32 - BUCKET_BITS)
    for start in range(0, max(len(letters) - 1, 1), CHUNK):
        part = letters[start : start + CHUNK + 2]
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + part[2:] * np.uint32(0x27D4EB2F)
        for runs in (pairs[:CHUNK], triples[:CHUNK]):
            counts += np.bincount((runs * np.uint32(0x165667B1)) >> shift, minlength=len(counts))
    return counts


@F.arrow_udf(T.StructType([T.StructField("bucket", T.BinaryType()), T.StructField("share", T.BinaryType())]))
def subwords_column(text: pa.Array) -> pa.Array:
    """The used buckets of each text and their shares, as packed arrays."""
    counts = [subword_counts(t or "") for t in text.to_pylist()]
    used = [np.flatnonzero(c) for c in counts]
    shares = [(c[u] / max(c.sum(), 1)).astype(np.float32) for c, u in zip(counts, used)]
    return pa.StructArray.from_arrays([pa.array([u.astype(np.int32).tobytes() for u in used], pa.binary()), pa.array([s.tobytes() for s in shares], pa.binary())], ["bucket", "share"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # of each bucket and language: embedding times softmax weights
    threshold: float = 0.0

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, probability and whether the prediction can be trusted."""
        found = []
        for text in texts:
            if not self.languages or not text or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0, False))
                continue
            counts = subword_counts(text)
            chances = _softmax(counts @ self.logits / max(counts.sum(), 1))
            best = int(chances.argmax())
            found.append((self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold)))
        return found


def train(bags: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, languages: list[str]) -> LanguageModel:
    """Embeddings and softmax weights by gradient descent, one text at a time."""
    rng = np.random.default_rng(SEED)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps = EPOCHS * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        chosen = order[step % len(bags)]
        bucket, share = bags[chosen]
        hidden = share @ embedding[bucket]
        error = _softmax(hidden @ weights)
        error[target[chosen]] -= 1
        rate = LEARNING_RATE * (1 - step / steps)
        back = weights @ error
        weights -= rate * np.outer(hidden, error)
        # shares of a text are small numbers: rescaled so that every text moves its buckets alike
        embedding[bucket] -= rate * np.outer(share / (share @ share), back) * 0.1
    return LanguageModel(languages, (embedding @ weights).astype(np.float64))


def sample_languages(known: DataFrame, rows_per_language: int) -> DataFrame:
    """At most ``rows_per_language`` ids of each language: doc_id, known_lang and
    place, from 1 on.

    A frequent language is thinned by hashed id before its rows are ranked, so its
    task gets no more of them as the table grows."""
    share = 1.5 * rows_per_language / F.count("*")
    shares = F.broadcast(known.groupBy("lang").agg(share.alias("share")))  # a row per language, as the model has
    thinned = known.join(shares, "lang").where(draw("doc_id") <= F.col("share"))
    ids = thinned.groupBy("doc_id").agg(F.min("lang").alias("known_lang"))
    place = F.row_number().over(Window.partitionBy("known_lang").orderBy(draw("doc_id"), "doc_id"))
    return ids.withColumn("place", place).where(F.col("place") <= rows_per_language)


def fit_language_model(docs: DataFrame, rows_per_language: int = FIT_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``rows_per_language`` documents of each language that
    are not held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id")).select("doc_id", "lang")
    sample = F.broadcast(sample_languages(known, rows_per_language))  # bounded by rows_per_language
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    rows = texts.select("known_lang", "place", subwords_column("text").alias("s")).select("known_lang", "place", "s.*").collect()
    rows.sort(key=lambda r: (r["place"], r["known_lang"]))
    languages = sorted({r["known_lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.empty(0))
    bags = [(np.frombuffer(r["bucket"], np.int32), np.frombuffer(r["share"], np.float32)) for r in rows]
    usable = [i for i, (bucket, _) in enumerate(bags) if len(bucket)]
    target = np.array([languages.index(r["known_lang"]) for r in rows])
    apart = [i for i in usable if rows[i]["place"] % 5 == 0]
    learn = [i for i in usable if rows[i]["place"] % 5]
    model = train([bags[i] for i in learn or usable], target[learn or usable], languages)
    chances = np.array([_softmax(share @ model.logits[bucket]) for bucket, share in (bags[i] for i in apart)]).reshape(len(apart), len(languages))
    model.threshold = rejection_threshold(chances.max(axis=1, initial=0), chances.argmax(axis=1) == target[apart]) if apart else 0.0
    return model


def rejection_threshold(confidence: np.ndarray, right: np.ndarray, min_precision: float = MIN_PRECISION) -> float:
    """The lowest confidence from which on enough predictions are right."""
    order = np.argsort(-confidence)
    precise = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= min_precision
    return float(confidence[order][np.flatnonzero(precise)[-1]]) if precise.any() else 1.0


PREDICTION_TYPE = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """Predicted language, its probability and whether it is accepted."""

    @F.arrow_udf(PREDICTION_TYPE)
    def predictions(texts: pa.Array) -> pa.Array:
        found = model.predict(texts.to_pylist())
        columns = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], PREDICTION_TYPE.names)

    return predictions(F.col(text))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs)
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_column(model).alias("p"))
    return found.select("doc_id", "held_out", "p.*")
