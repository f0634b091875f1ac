"""Joining anomalous records that lie close in place and time into incidents.

The cells of the grid are numbered from 1, row by row.  Two records are linked if their
cells touch, or are the same, and their times differ by at most the gap; an incident is
everything that links connect.

Pairs of records are never formed.  In one cell the records whose neighbours in time lie
within the gap make a spell.  Two spells of touching cells have a link exactly if the time
between them is at most the gap, so only spells are paired, and only those that share a
stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.time import MS_PER_DAY
from cellwatch.operators.components import connected_components
from cellwatch.session import materialize

CELLS_PER_ROW = 100


def spells(records: DataFrame, gap_ms: int) -> DataFrame:
    """Runs of records of one cell with at most ``gap_ms`` between one time and the next.

    ``records`` has square_id, time_ms and error, none of the first two null.  They are summed by
    cell and time first, so repeated records of a busy cell don't reach the window."""
    times = records.groupBy("square_id", "time_ms").agg(F.count(F.lit(1)).alias("records"), F.max("error").alias("max_error"))
    in_cell = Window.partitionBy("square_id").orderBy("time_ms")
    begins = F.coalesce(F.col("time_ms") - F.lag("time_ms").over(in_cell) > gap_ms, F.lit(True))
    numbered = times.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(in_cell))
    return numbered.groupBy("square_id", "spell").agg(
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        F.sum("records").alias("records"),
        F.max("max_error").alias("max_error"),
    ).drop("spell")


def spell_links(found: DataFrame, gap_ms: int, cells_per_row: int = CELLS_PER_ROW) -> DataFrame:
    """Linked pairs (a, b) of spells in touching cells, each spell named by its start and cell.

    A spell looks for the cell to its right and the three below; the others find it.  Both
    sides are dealt by cell and stretch of time, so a long history stays in small groups."""
    stretch = max(gap_ms, MS_PER_DAY)
    name = F.struct("start_ms", "square_id")
    cell = F.col("square_id").cast("bigint")
    column = F.pmod(cell - 1, F.lit(cells_per_row))
    right = F.when(column < cells_per_row - 1, F.array(cell + 1, cell + cells_per_row + 1)).otherwise(F.array())
    left = F.when(column > 0, F.array(cell + cells_per_row - 1)).otherwise(F.array())
    near = F.concat(right, left, F.array(cell + cells_per_row))

    def stretches(first, last):
        return F.explode(F.sequence(F.floor(first / stretch), F.floor(last / stretch)))

    on_grid = found.where("square_id >= 1")
    seekers = on_grid.select(name.alias("a"), (F.col("start_ms") - gap_ms).alias("from_ms"), (F.col("end_ms") + gap_ms).alias("to_ms"), F.explode(near).alias("cell"))
    seekers = seekers.select("*", stretches(F.col("from_ms"), F.col("to_ms")).alias("stretch"))
    there = on_grid.select(name.alias("b"), "start_ms", "end_ms", cell.alias("cell"), stretches(F.col("start_ms"), F.col("end_ms")).alias("stretch"))
    return seekers.join(there, ["cell", "stretch"]).where("start_ms <= to_ms and end_ms >= from_ms").select("a", "b")


def join_incidents(records: DataFrame, gap_ms: int, cells_per_row: int = CELLS_PER_ROW) -> DataFrame:
    """One row per incident: where and when it began, its end, cells, records and largest error.

    Records without a cell or time belong to no incident.  A cell below 1 is off the grid and
    touches only itself."""
    found = materialize(spells(records.where("square_id is not null and time_ms is not null"), gap_ms), "spells")
    # the smallest spell that a spell can reach is the earliest, in the smallest cell: the incident's own name
    reached = connected_components(spell_links(found, gap_ms, cells_per_row))
    own = F.struct("start_ms", "square_id")
    named = found.withColumn("node", own).join(reached, "node", "left").withColumn("root", F.coalesce("root", "node"))
    incidents = named.groupBy("root").agg(
        F.max("end_ms").alias("end_ms"),
        F.count_distinct("square_id").alias("squares"),
        F.sum("records").alias("records"),
        F.max("max_error").alias("max_error"),
    )
    return incidents.select(F.col("root.square_id").alias("first_square_id"), "root.start_ms", "end_ms", "squares", "records", "max_error")
