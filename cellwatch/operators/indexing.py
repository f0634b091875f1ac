"""Positions and running sums over a large table.

Rows are dealt into range partitions of their order and written once, each with
the number of its partition (``_slot``) and its place there (``_place``).  One
row per partition then says how much lies before it; those few rows are summed
in Spark and joined back.  No task sees more than one range partition, the driver
holds nothing that grows with the rows, and since the dealt rows are stored, a
lost executor can't change where they were cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.session import run_folder

PLACE_BITS = 33  # monotonically_increasing_id keeps the place within the partition in the lower 33 bits

# Largest table of group starts that is broadcast; beyond it they are joined by a shuffle.
BROADCAST_GROUPS_LIMIT = 500_000


def deal_in_order(df: DataFrame, order: Sequence[str | Column], slots: int | None = None) -> DataFrame:
    """``df`` written in range partitions of ``order``, with ``_slot`` and ``_place``.

    ``slots`` is the number of partitions, by default that of the session's shuffles.
    Rows that are equal in ``order`` share a partition."""
    ranged = df.repartitionByRange(slots, *order) if slots else df.repartitionByRange(*order)
    number = F.monotonically_increasing_id()
    numbered = ranged.sortWithinPartitions(*order).withColumn("_number", number)
    placed = numbered.select(
        *df.columns,
        F.shiftright("_number", PLACE_BITS).alias("_slot"),
        F.col("_number").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place"),
    )
    path = run_folder(df.sparkSession, "in-order")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def dense_index(
    df: DataFrame,
    order: str | Sequence[str],
    out: str = "row_index",
    within: Sequence[str] = (),
    size: str | None = None,
    slots: int | None = None,
) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ``order``, nulls first.

    With ``within``, positions start anew for each group of equal values in those
    columns, however large a group is.  ``size`` names a column for the group's
    number of rows.  Rows that are equal in ``order`` take their positions in any order.
    """
    order = [order] if isinstance(order, str) else list(order)
    dealt = deal_in_order(df, [*within, *order], slots)
    keys = [F.col(c).alias(f"_group{i}") for i, c in enumerate(within)]
    names = [f"_group{i}" for i in range(len(keys))]
    parts = dealt.groupBy(*keys, F.col("_slot").alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*names)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *names,
        "_part",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(group).alias("_size"),
    )
    if not within or starts.count() <= BROADCAST_GROUPS_LIMIT:  # without groups there is one row for each partition
        starts = F.broadcast(starts)
    same = F.col("_slot") == F.col("_part")
    for column, name in zip(within, names):
        same = same & F.col(column).eqNullSafe(F.col(name))
    position = (F.col("_place") + F.col("_shift")).alias(out)
    return dealt.join(starts, same).select(*df.columns, position, *([F.col("_size").alias(size)] if size else []))


def prefix_sums(df: DataFrame, key: str, weight: str, out: str = "start", slots: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows with a smaller ``key`` (which must be unique)."""
    dealt = deal_in_order(df, [key], slots)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(F.col("_slot").alias("_part")).agg(F.sum(weight).alias("_weight"))
    starts = parts.select("_part", F.coalesce(F.sum("_weight").over(everything), F.lit(0)).alias("_before"))
    before = Window.partitionBy("_slot").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(weight).over(before), F.lit(0))
    placed = dealt.withColumn("_inside", inside).join(F.broadcast(starts), F.col("_slot") == F.col("_part"))
    return placed.select(*df.columns, (F.col("_before") + F.col("_inside")).cast("bigint").alias(out))
