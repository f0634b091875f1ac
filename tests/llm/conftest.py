from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("score", T.StringType()),  # clashes with names that operators return
    ]
)

# Invented texts: prose, copies, blank and null texts, symbols, capitals, and one very long line.
PROSE = "The river ran past the old mill and the miller watched it turn from morning until night.\nNobody came by."
TEXTS = [
    PROSE,
    PROSE,
    None,
    "",
    " \n\t\n",
    "one two",
    "Größe façade 漢字 😀 naïve.\r\nzwei drei vier fünf sechs sieben acht neun zehn elf",
    "BUY!! NOW!! " * 40,
    "word | other | third | fourth | fifth | sixth | " * 8,
    "a b c d e f g h i j k l m n o p " * 3000,
    "x" * 50_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", len(t or ""), "?") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture
def folder(tmp_path):
    """Writes tables into a folder of their own, as jobs read them."""

    def write(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
