"""The newest distinct records of a table.

Scanning rows from the newest offset down, the first delivery met of each
record is its newest one.  The n newest distinct records therefore lie among
the m newest rows as soon as those hold n distinct records.  The operator takes
the m newest rows (a per-task top-m and one merge of few rows) and keeps each
record's newest delivery among them.  Only if those hold fewer than n records,
because some repeat very often, is the newest row of every record found by a
distributed aggregate.  Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The n rows with the largest ``order`` value."""
    return df.orderBy(F.col(order).desc()).limit(int(n))


def _first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_distinct(df: DataFrame, key: str, order: str, n: int, start: int | None = None) -> DataFrame:
    """The n rows with the largest ``order`` after keeping each key's newest row.

    Rows with a null key are left out.  ``order`` must be unique.
    """
    n = int(n)
    keyed = df.where(F.col(key).isNotNull())
    m = max(start or 16 * n, 1)
    top = newest_rows(keyed, order, m)
    stats = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("keys")).first()
    if stats["keys"] >= n or stats["rows"] < m:
        return newest_rows(_first_per_key(top, key, order), order, n)
    newest = keyed.groupBy(key).agg(F.max_by(F.struct(*df.columns), order).alias("_row")).select("_row.*")
    return newest_rows(newest, order, n)
