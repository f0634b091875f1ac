"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix by its weight, at most ``max_copies`` times
its own size.  A source due 1.3 times its size keeps one certain copy of every
document; the other 0.3 is a sample.  Documents are ranked by random odds over
inclusion odds, u/(1-u) : p/(1-p), with u drawn from the hash of doc_id, and
those ranked first are taken until the source's words are reached.  Inclusion odds
lean towards longer documents, which hold more connected text: up to ``LEAN`` times
those of the source for long ones, and down to the inverse for short ones.

A source's few long documents are drawn first; the short ones then close the
gap, so the words taken end close to the target.  The rank at which a source's
sample ends comes from word sums per cell of ranks.  The cell in which it lies is cut
into cells again until it holds few rows, so no task sorts more than those, and a
document's copies follow from its own row and its source's row alone.

Defined cases: a null text has size 0; a null source is a source of its own;
repeated doc_ids share their luck; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.common import WORD_PATTERN
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5  # words of the mix over words of all documents
MAX_COPIES = 2
LEAN = 2.0
RANKS = 1 << 52
CELL_BITS = 9  # a cell of ranks is cut into 512
SORTED_ROWS = 10_000  # a cell with no more rows is sorted
LONG_SHARE = 1 / 200  # a document with more of its source's words counts as long


def text_size(text: str | Column = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size, usual_size (mean words of a document) and target words of each source.

    Weights repeat over the sources in code point order, null last.  What a
    source cannot take is shared among the others by weight: each target is the
    smaller of its limit and weight times one common level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("usual_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row for each source
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("limit", F.lit(float(max_copies)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    filled = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (share * total - filled) / open_weight)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", "usual_size", target.alias("target"))


def _rank(doc_id: Column, chance: Column, size: Column, usual_size: Column) -> Column:
    """Pareto rank scaled to whole numbers from 0 up to 2**52."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 12) + F.lit(0.5)) / F.lit(float(RANKS))
    lean = F.least(F.greatest(F.try_divide(size, usual_size), F.lit(1 / LEAN)), F.lit(LEAN))
    odds = (u / (1 - u)) / (F.coalesce(lean, F.lit(1.0)) * chance / (1 - chance))
    return F.floor(odds / (1 + odds) * F.lit(float(RANKS)))


def _crossing_cells(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """For each source the small cell of ranks, from ``low`` to below ``high``, in which its
    words reach the goal, and the words ``before`` it."""
    cells = goals.select(F.col("source").alias("s"), "goal", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"))
    width = RANKS
    while True:
        width >>= CELL_BITS
        inside = rows.join(F.broadcast(cells), F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + (width << CELL_BITS)))
        sums = inside.groupBy("s", "goal", "low", "before", F.expr(f"(rank - low) div {width}").alias("cell")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        start = F.col("before") + F.sum("words").over(Window.partitionBy("s").orderBy("cell")) - F.col("words")
        reached = sums.withColumn("start", start).where("start <= goal").groupBy("s", "goal").agg(F.max(F.struct("cell", "low", "start", "n")).alias("c"))
        found = reached.select("s", "goal", (F.col("c.low") + F.col("c.cell") * width).alias("low"), F.col("c.start").alias("before"), "c.n")
        cells = materialize(found, "mix-cells")
        if width < 1 << CELL_BITS or (cells.agg(F.max("n")).first()[0] or 0) <= SORTED_ROWS:
            return cells.select("s", "goal", "low", (F.col("low") + width).alias("high"), "before")


def _rank_ends(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """For each source the last rank taken (``end``) and the words up to it.

    ``rows`` has source, rank and size; ``goals`` has source and goal.
    """
    crossing = _crossing_cells(rows, goals)
    inside = rows.join(crossing, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    taken = inside.withColumn("upto", upto).withColumn("previous", F.coalesce(F.lag("upto").over(Window.partitionBy("source").orderBy("rank")), "before"))
    chosen = taken.where(F.col("upto") + F.col("previous") <= 2 * F.col("goal")).groupBy("source").agg(F.max("rank").alias("end"), F.max("upto").alias("words"))
    joined = crossing.join(chosen, F.col("s").eqNullSafe(F.col("source")), "left")
    return joined.select(F.col("s").alias("source"), F.coalesce("end", F.col("low") - 1).alias("end"), F.coalesce("words", "before").alias("words"))


def mixing_plan(sized: DataFrame, **settings) -> DataFrame:
    """One row for each source: its target, certain copies and where its samples
    of long and short documents end.  ``sized`` has doc_id, source and size."""
    sources = source_targets(sized, **settings)
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("copies", F.floor(factor + 1e-12)).withColumn("chance", F.greatest(factor - F.col("copies"), F.lit(0.0)))
    sources = materialize(sources.withColumn("long_size", F.col("source_size") * LONG_SHARE), "mix-sources")
    sampled = sources.where("chance > 0").select(F.col("source").alias("s"), "chance", "long_size", "usual_size")
    rows = sized.join(sampled, F.col("source").eqNullSafe(F.col("s")))
    rows = rows.select("source", "size", (F.col("size") > F.col("long_size")).alias("long"), _rank(F.col("doc_id"), F.col("chance"), F.col("size"), F.col("usual_size")).alias("rank"), "chance")
    long_rows = rows.where("long")
    long_goals = long_rows.groupBy("source").agg((F.sum("size") * F.first("chance")).alias("goal"))
    long_ends = materialize(_rank_ends(long_rows, long_goals), "mix-long").select(F.col("source").alias("l"), F.col("end").alias("long_end"), F.col("words").alias("long_words"))
    goals = sources.where("chance > 0").join(long_ends, F.col("source").eqNullSafe(F.col("l")), "left")
    rest = F.col("source_size") * F.col("chance") - F.coalesce("long_words", F.lit(0))
    short_ends = _rank_ends(rows.where("not long"), goals.select("source", F.greatest(rest, F.lit(0.0)).alias("goal")))
    short_ends = short_ends.select(F.col("source").alias("r"), F.col("end").alias("short_end"))
    plan = sources.join(long_ends, F.col("source").eqNullSafe(F.col("l")), "left").join(short_ends, F.col("source").eqNullSafe(F.col("r")), "left")
    return materialize(plan.select(*sources.columns, "long_end", "short_end"), "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and the number of ``copies`` to take."""
    plan = plan.select(F.col("source").alias("planned_source"), "source_size", "target", F.col("copies").alias("certain"), "chance", "usual_size", "long_size", "long_end", "short_end")
    end = F.when(F.col("size") > F.col("long_size"), F.col("long_end")).otherwise(F.col("short_end"))
    sampled = F.when(F.col("chance") > 0, _rank(F.col("doc_id"), F.col("chance"), F.col("size"), F.col("usual_size")) <= end).otherwise(False)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    return joined.withColumn("copies", F.col("certain") + F.coalesce(sampled, F.lit(False)).cast("int"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", text_size().alias("size")), "mix-sizes")
    mixed = with_copies(sized, mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed_copies(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    sized = materialize(docs.select("doc_id", "source", text_size().alias("size")), "mix-sizes")
    plan = mixing_plan(sized, **settings)
    row = docs.select("doc_id", "source", F.struct("*").alias("row"), text_size().alias("size"))
    return with_copies(row, plan).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
