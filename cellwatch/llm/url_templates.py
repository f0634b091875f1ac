"""URL filters: fixed rules, and a path-template tree for what they leave open.

Each host has a tree of path segments.  Digits are generalised first; then, level by
level, segments below a node become one wildcard if the node has many that hardly
repeat.  First segments with and without ruled urls never share a branch.  Urls that the rules
decide serve as labels: branches whose share of blocked urls does not differ
significantly from their labelled siblings' are merged, and a template is
rejected if its blocked share, smoothed towards its branch and a low prior, is too
high.  Without labels nearby, urls are allowed.

All steps run on counts of equal (host, path shape) pairs, so a host with a
third of all pages adds only its distinct shapes.

Defined cases: host and path of a null url or one without ``://`` are empty
strings and get the verdict of their (empty) template; every row is returned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import materialize
from cellwatch.sources.tables import read_table

# Which urls are known to be wanted: a host with its subdomains, and how the path starts.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

TREE_DEPTH = 4  # deeper segments share one wildcard
FIXED_SEGMENTS = 20  # a node with no more different segments keeps them all
FIXED_REPEATS = 2.0  # so does one whose segments have this many urls on average
NAMED_URLS = 10  # elsewhere, segments with fewer urls become a wildcard
MERGE_DEVIATIONS = 2.0  # siblings' blocked shares that differ less are merged
PRIOR_URLS = 5.0  # labelled urls that the smoothing counts for
PRIOR_SHARE = 0.1  # share of blocked urls presumed where nothing is labelled
BLOCK_SHARE = 0.5


def url_parts(url: str | Column = "url") -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a url."""
    url = F.col(url) if isinstance(url, str) else url
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def match_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        at_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(at_host & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def path_shape(path: Column) -> Column:
    """The path with each run of digits as one mark and empty segments left out."""
    return F.regexp_replace(F.regexp_replace(path, r"[0-9]+", "#"), r"/+", "/")


def grow_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, shape, n, ...) with the ``branch`` (first segment) and
    ``template`` of each shape after variable segments became wildcards."""
    segments = F.filter(F.split("shape", "/"), lambda s: s != "")
    tree = shapes.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(TREE_DEPTH):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        nodes = tree.groupBy("host", "template", "segment").agg(F.sum("n").alias("n"), (F.sum("labelled") > 0).alias("ruled"))
        parents = nodes.groupBy("host", "template").agg(F.sum("n").alias("total"), F.count("segment").alias("kinds"))
        fixed = (F.col("kinds") <= FIXED_SEGMENTS) | (F.col("total") >= FIXED_REPEATS * F.col("kinds"))
        named = nodes.join(parents, ["host", "template"]).select("host", "template", "segment", "ruled", (fixed | (F.col("n") >= NAMED_URLS)).alias("common"))
        tree = tree.join(named, ["host", "template", "segment"], "left")
        step = F.when(F.col("segment").isNull(), "").when(F.col("common"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        tree = tree.withColumn("template", F.concat("template", step))
        if level == 0:
            tree = tree.withColumn("branch", F.when(F.col("ruled") & ~F.col("common"), "ruled").otherwise(F.col("template")))
        tree = tree.drop("common", "ruled", "segment")
        tree = materialize(tree, "url-tree")  # each level reads the tree three times
    deeper = F.when(F.size("segments") > TREE_DEPTH, "/**").otherwise("")
    return tree.withColumn("template", F.concat("template", deeper)).drop("segments")


def _smoothed(blocked: str, labelled: str, prior: Column) -> Column:
    return (F.col(blocked) + PRIOR_URLS * prior) / (F.col(labelled) + PRIOR_URLS)


def judge_templates(tree: DataFrame) -> DataFrame:
    """Smoothed blocked share (``purity``) of the templates in each host's branches.

    ``tree`` has host, branch, template, and counts of labelled and blocked urls.
    """
    counts = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    branches = tree.groupBy("host", "branch").agg(*counts)
    hosts = branches.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    share = F.try_divide("host_blocked", "host_labelled")  # null, like all below, without labels
    spread = F.sqrt(F.try_divide(share * (1 - share), F.col("labelled")))
    alike = F.abs(F.try_divide("blocked", "labelled") - share) <= MERGE_DEVIATIONS * spread
    branches = branches.join(hosts, "host").withColumn("merged", F.when(alike, "merged").otherwise(F.col("branch")))
    pooled = branches.groupBy("host", "merged").agg(*counts).withColumnsRenamed({"labelled": "pool_labelled", "blocked": "pool_blocked"})
    pooled = pooled.withColumn("branch_purity", _smoothed("pool_blocked", "pool_labelled", F.lit(PRIOR_SHARE)))
    branches = branches.join(pooled, ["host", "merged"]).select("host", "branch", "branch_purity")
    templates = tree.groupBy("host", "branch", "template").agg(*counts).join(branches, ["host", "branch"])
    return templates.select("host", "branch", "template", _smoothed("blocked", "labelled", F.col("branch_purity")).alias("purity"))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of each url.

    ``pages`` has page_id and url; other columns are left out."""
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", match_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path")))
    labelled, blocked = F.count("fit"), F.count_if(F.col("fit.verdict") == "block")
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("n"), labelled.alias("labelled"), blocked.alias("blocked"))
    tree = grow_templates(materialize(shapes, "url-shapes"))
    known = materialize(tree.join(judge_templates(tree), ["host", "branch", "template"]).select("host", "shape", "template", "purity"), "url-templates")
    learned = F.when(F.col("purity") >= BLOCK_SHARE, "block").otherwise("allow")
    verdict = F.coalesce("fit.verdict", learned)
    return urls.join(known, ["host", "shape"], "left").select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "template", "purity")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"))
