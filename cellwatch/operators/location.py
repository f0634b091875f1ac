"""Attaching cell locations to records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest location list that is broadcast to every task.  A city grid has
# 10,000 cells; beyond this limit the join falls back to a shuffle join, and
# adaptive execution splits the partition of a hot cell.
BROADCAST_CELLS_LIMIT = 2_000_000


def unique_locations(cells: DataFrame) -> DataFrame:
    """One (square_id, lat, lon) per cell; repeated rows of a cell are copies."""
    return (
        cells.where(F.col("square_id").isNotNull())
        .groupBy("square_id")
        .agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    )


def locations_for_join(cells: DataFrame, limit: int = BROADCAST_CELLS_LIMIT) -> DataFrame:
    """Deduplicated locations, marked for broadcast when their size is checked."""
    loc = unique_locations(cells)
    if loc.count() <= limit:
        return F.broadcast(loc)
    return loc


def attach_location(df: DataFrame, cells: DataFrame, limit: int = BROADCAST_CELLS_LIMIT) -> DataFrame:
    """Left-join lat and lon by square_id; never adds or drops rows."""
    loc = locations_for_join(cells, limit)
    cols = [c for c in df.columns]
    joined = df.join(loc, df["square_id"] == loc["square_id"], "left")
    return joined.select(*[df[c] for c in cols], loc["lat"], loc["lon"])
