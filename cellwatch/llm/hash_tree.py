"""A Merkle manifest: one digest for a dataset, and a proof for every row.

Rows are leaves.  Within a group (a source, say) every ``FAN_OUT`` consecutive
nodes become one node, the hash of their digests, until one is left; the groups'
last nodes are joined likewise into the root.  Whoever keeps the root can check a
row with its proof alone: the digests beside it at every level up to the root.

The proofs come from pointer jumping.  Every inner node first knows its parent and
the digests beside it.  Each self-join then adds what the node it points to knows,
which doubles the distance, so a tree of a trillion rows takes four joins.  Leaves
take the path of the node above them, so paths are stored once for 16 rows.

Defined cases: a null value counts as ``-``; a null group comes first; a group of one
row is its own last node; rows with equal or null keys are ordered by their digest;
an empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators.indexing import dense_index
from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

FAN_OUT = 16
BROADCAST_PATHS_LIMIT = 2_000  # nodes, of at most about 10 KB each

PATH = "array<struct<left: string, right: string>>"  # digests beside a node, from its own level up
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length so that none can run into the next."""
    strings = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")) for s in strings]
    return F.sha2(F.concat(*sized), 256)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _beside(digests: Column, place: Column) -> Column:
    """The digests left and right of the one at 0-based ``place`` of a run."""
    left = F.array_join(F.slice(digests, F.lit(1), place), "")
    right = F.array_join(F.slice(digests, place + 2, F.lit(FAN_OUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _join_runs(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above ``nodes`` (tree, place, size, digest, and what else is to be kept).

    ``size`` is the number of nodes on a tree's level.  A node that has its level to
    itself is passed on unchanged."""
    kept = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    runs = nodes.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"), "size").agg(F.sort_array(F.collect_list(F.struct("place", *kept))).alias("children"))
    digests = F.col("children.digest")
    digest = F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
    node_id = F.struct("tree", F.lit(level).alias("level"), "place")
    return runs.select("tree", "place", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"), (F.col("size") == 1).alias("alone"), "children", digest.alias("digest"), node_id.alias("id"))


def _grow(nodes: DataFrame, level: int) -> list[DataFrame]:
    """All levels above ``nodes`` until every tree has one node left."""
    levels = []
    while nodes.where("size > 1").limit(1).count():
        levels.append(materialize(_join_runs(nodes.where("size > 1"), level), "tree-level"))
        nodes, level = levels[-1].select("tree", "place", "size", "digest", "id"), level + 1
    return levels


def _links(runs: DataFrame, last_of_group: bool) -> DataFrame:
    """Each child of ``runs`` with its parent (``up``) and one step of its path."""
    children = runs.select(F.col("id").alias("up"), F.col("children.digest").alias("digests"), F.posexplode("children").alias("at", "child"))
    subroot = F.col("child.digest") if last_of_group else F.lit(None).cast("string")
    return children.select("child.id", "up", F.array(_beside(F.col("digests"), F.col("at"))).alias("path"), subroot.alias("subroot"))


def paths_to_root(links: DataFrame) -> DataFrame:
    """Follow ``up`` to the end by pointer jumping.

    ``links`` has id, up, path and subroot; the root's ``up`` is null.  A node's path
    becomes its own steps followed by those of all its ancestors."""
    while (going := links.where("up is not null")).limit(1).count():
        known = links.select(F.col("id").alias("at"), F.col("up").alias("further"), F.col("path").alias("more"), F.col("subroot").alias("above"))
        ahead = known.join(going.select(F.col("up").alias("at")).distinct(), "at", "left_semi")
        if ahead.count() <= BROADCAST_PATHS_LIMIT:  # few ancestors, each shared by many nodes
            ahead = F.broadcast(ahead)
        jumped = going.join(ahead, F.col("up") == F.col("at"))
        jumped = jumped.select("id", F.col("further").alias("up"), F.concat("path", "more").alias("path"), F.coalesce("subroot", "above").alias("subroot"))
        links = materialize(links.where("up is null").union(jumped), "tree-paths")
    return links.drop("up")


def prove_rows(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Every row of ``leaves`` with its ``subroot``, the ``root`` and its proof, ``path``.

    ``leaves`` has the column ``digest``; rows follow each other by ``order`` within
    ``group`` (a string column).  Other columns must be sortable and are kept, except
    for names that this function returns."""
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # sorts as the group does, null first
    rows = leaves.select(tree.alias("tree"), F.struct(*order, "digest").alias("key"), "digest", F.struct(*kept).alias("row"))
    placed = dense_index(rows, ["key"], "place", within=["tree"], size="size").drop("key")
    first = materialize(_join_runs(placed, 1), "tree-level")
    levels = _grow(first.select("tree", "place", "size", "digest", "id"), 2)

    lasts = [level.where("size = 1").select("tree", "digest", "id") for level in (first, *levels)]
    groups = lasts[0]
    for more in lasts[1:]:
        groups = groups.union(more)
    groups = dense_index(groups, "tree", "place", size="size").withColumn("tree", F.lit("/"))
    top = _grow(groups, 1)

    root = (top[-1] if top else groups).select("digest", "id").first()
    root_digest = F.lit(root["digest"] if root else None).cast("string")
    end = (top[-1] if top else groups).select("id", F.lit(None).cast(first.schema["id"].dataType).alias("up"), F.array().cast(PATH).alias("path"), (F.lit(None).cast("string") if top else F.col("digest")).alias("subroot"))
    links = end
    for i, level in enumerate(top):
        links = links.union(_links(level, i == 0))
    for level in levels:
        links = links.union(_links(level, False))
    paths = paths_to_root(materialize(links, "tree-links")).withColumnRenamed("id", "node")

    runs = first.join(paths, F.col("id") == F.col("node"))
    members = runs.select("subroot", "path", "alone", F.col("children.digest").alias("digests"), F.posexplode("children").alias("at", "child"))
    own = F.when(F.col("alone"), F.array().cast(PATH)).otherwise(F.array(_beside(F.col("digests"), F.col("at"))))
    return members.select("child.row.*", "subroot", root_digest.alias("root"), F.concat(own, "path").alias("path"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, put to the test: a fifth of the texts is
    changed to lower case, and each row is checked with its original proof."""
    docs = read_table(spark, data_dir, "documents").select(*FIELDS)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*FIELDS[:-1], lowered))
    leaves = materialize(docs.select("doc_id", "source", row_digest(*FIELDS).alias("digest"), changed.alias("changed")), "tree-leaves")
    proved = prove_rows(leaves, "source", ["doc_id"])
    siblings = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step["left"], step["right"]))), "")
    folded = fold(F.coalesce("changed", "digest"), "path")
    checked = proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
