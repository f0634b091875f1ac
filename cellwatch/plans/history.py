"""The lasting record history: daily files cleaned and filed under each record's own day.

Files hold late rows and rows delivered twice.  The history keeps each distinct
row once, partitioned by the UTC day of its time.  Rows without a time have no
day and go to a quarantine table beside it.  Both tables only grow by rows they
don't hold yet, so a file can be loaded again, in any order, without effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.time import utc_day
from cellwatch.schema import CDR_FIELDS
from cellwatch.session import run_folder
from cellwatch.sources import tables

HISTORY_COLUMNS = ("day", *CDR_FIELDS, "source_file")

CLEAN_HISTORY_SQL = f"""SELECT DISTINCT DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS day, {', '.join(CDR_FIELDS)}, source_file
FROM cdr_records WHERE time_ms IS NOT NULL"""


def add_new_rows(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append those distinct ``rows`` that the table at ``path`` lacks; return the table.

    Null equals null and NaN equals NaN, but null and NaN differ.  Runs that
    write to one table must follow each other.  Of a partitioned table only the
    partitions that ``rows`` fall into are read, and each gets few files, however
    many tasks write: their rows are gathered by partition, large ones split.
    """
    spark = rows.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    rows.limit(0).write.mode("append").partitionBy(*partition_by).parquet(path)  # the table exists from here on
    held = spark.read.schema(schema).parquet(path).select(*rows.columns)
    for column in partition_by:
        held = held.where(F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()]))
    new = rows.subtract(held)
    gathered = new.hint("rebalance", *partition_by) if partition_by else new
    gathered.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*rows.columns)


def load_history(records: DataFrame, folder: str) -> DataFrame:
    """Add CDR rows to the history in ``folder`` and return all of it.

    ``history`` holds the rows by day and ``no-time`` those without a time.
    """
    rows = records.select(utc_day("time_ms").alias("day"), *CDR_FIELDS, "source_file")
    add_new_rows(rows.where(F.col("time_ms").isNull()).drop("day"), f"{folder}/no-time")
    return add_new_rows(rows.where(F.col("time_ms").isNotNull()), f"{folder}/history", "day")


def clean_cdr_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The history after loading all stored CDR rows into ``folder`` (default: a new one)."""
    return load_history(tables.cdr_records(spark, data_dir), folder or run_folder(spark, "history"))
