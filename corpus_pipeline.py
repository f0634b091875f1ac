"""From raw documents to a tokenised training mix, in five stages.

Each stage takes all documents that the stage before it kept.  ``run`` writes
every stage's result as Parquet to the shared folder and reads it back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm.byte_bpe import tokenize_documents
from cellwatch.llm.mixing import mixed_copies
from cellwatch.llm.quality_classifier import keep_likely_good
from cellwatch.llm.quality_rules import keep_good_documents
from cellwatch.llm.simhash import keep_one_of_each
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no anomaly."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the whole documents table counts as good."""
    return keep_likely_good(docs, read_table(spark, sf_dir, "labels"), read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_copies(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids, without the texts."""
    return tokenize_documents(docs).drop("text", "n_chars")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_duplicates),
    ("source mixing", source_mix),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
