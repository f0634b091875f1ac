"""Stored Parquet tables of a data folder.

A data folder holds one Parquet table per name: ``cdr_records``, ``cdr_feed``,
``result_messages``, ``grid_cells``, ``detector_models``, ``model_centres`` and
``events``.  Readers select columns lazily, so Catalyst prunes the scan to the
columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def cdr_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_records")


def cdr_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_feed")


def result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_messages")


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_cells")


def detector_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_models")


def model_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_centres")
