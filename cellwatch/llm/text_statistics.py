"""Rule statistics of a text: counts that tell prose from junk.

Words are runs of characters other than ASCII white space.  Repeats are counted
in word windows of the whole text, however long it is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5

# Base rules: a text fails with fewer words, or more repeated words in a hundred.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class TextStatistics:
    n_words: int = 0
    word_chars: int = 0  # code points inside words
    n_symbols: int = 0
    n_dup_lines: int = 0  # lines with a word that equal an earlier line
    n_repeat_words: int = 0  # words in windows that occur twice or more
    n_distinct_words: int = 0
    n_capital_words: int = 0  # words of several letters, all ASCII letters capital
    n_marks: int = 0  # sentence marks . ! ?
    n_exclamations: int = 0


STATISTICS = tuple(TextStatistics.__dataclass_fields__)
STATISTICS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words covered by windows of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reach = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, reach)
            reach = start + width
    return covered


def text_statistics(text: str | None) -> TextStatistics:
    """Statistics of one text; a null or blank text has none of anything."""
    if not text:
        return TextStatistics()
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, ASCII_SPACE)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words),
        n_distinct_words=len(set(words)),
        n_capital_words=sum(w.isupper() and len(w) > 1 for w in words),
        n_marks=sum(map(text.count, ".!?")),
        n_exclamations=text.count("!"),
    )


@F.arrow_udf(STATISTICS_TYPE)
def statistics_column(text: pa.Array) -> pa.Array:
    """The statistics of each text."""
    values = np.array([astuple(text_statistics(t.as_py())) for t in text], np.int64).reshape(len(text), -1)
    return pa.StructArray.from_arrays([pa.array(c) for c in values.T], list(STATISTICS))


def features(values: np.ndarray) -> np.ndarray:
    """Scale-free features of statistics rows (one row a text, columns in the
    order of ``TextStatistics``)."""
    v = np.asarray(values, np.float64).reshape(-1, len(STATISTICS))
    words, chars, symbols, dup_lines, repeats, distinct, capitals, marks, exclamations = v.T
    n = np.maximum(words, 1)
    return np.column_stack(
        [
            np.log1p(words),
            chars / n,
            symbols / n,
            dup_lines / n,
            repeats / n,
            np.log(np.maximum(distinct, 1)) / np.log(np.maximum(n, 2)),
            capitals / n,
            marks / n,
            exclamations / n,
        ]
    )


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """The fixed rules, before any learned verdict."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
